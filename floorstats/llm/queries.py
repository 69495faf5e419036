"""Predefined per-document reports over a directory containing ``documents`` and ``benchmark``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorstats.llm import (
    bpe,
    language_id,
    language_model,
    personal_data,
    pii_candidates,
    secret_scan,
)
from floorstats.llm.corpus import in_fold, read_benchmark, read_documents, text_or_empty
from floorstats.llm.decontamination import flag_contaminated
from floorstats.llm.licenses import scan_licenses
from floorstats.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from floorstats.llm.quality import check_quality
from floorstats.llm.repeats import remove_repeats
from floorstats.llm.spans import span_report


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, folds=7)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.shortlist.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or re-parameterised."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 80% similarity threshold on four-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, a too-short-or-repetitive flag, and whether it is kept."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    checked = check_quality(read_documents(spark, data_dir), report=metric_cols)
    return checked.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's best-matching license and all detected licenses."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn("licenses", F.array_join("licenses", ","))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, using a model trained on the same documents."""
    docs = read_documents(spark, data_dir)
    scanned = personal_data.find_personal_data(docs, personal_data.fit(docs))
    return span_report(scanned, pii_candidates.BASE_KINDS)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, folds=4)
    predictions = language_id.identify(docs, language_id.train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed as repeated 200-byte substrings, with a digest of the remainder."""
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of the token IDs and the decoded text."""
    encoded = bpe.encode(
        read_documents(spark, data_dir), bpe.load_vocabulary(), round_trip=True
    )
    decimal_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, access keys, private keys and signed tokens per document."""
    scanned = secret_scan.find_secrets(read_documents(spark, data_dir))
    return span_report(scanned, secret_scan.BASE_KINDS)
