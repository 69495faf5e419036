"""Detect licence texts and notices by Dice coefficient, using only built-in Spark functions.

Each sentence, line and paragraph of a document is treated as a passage, as is its full text.
Passages and templates are normalised into sets of word bigrams. Sets of sizes a and b can reach a
Dice coefficient of t only if t / (2 - t) <= a / b <= (2 - t) / t, so a passage is compared only
with templates in that size range. Templates are passed as an in-memory argument, so their size is
bounded. Only matches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorstats.llm.corpus import bind_once, row_key, text_or_empty, window_starts
from floorstats.llm.license_texts import TEMPLATES
from floorstats.operators.lookups import join_lookup

# Sentence, line and paragraph delimiters. A blank line in a code comment also ends a paragraph.
PASSAGE_BREAKS = (r"[.!?]\s", r"\n", r"\n[\x20\t\r#*/;-]*\n")

# Maps spelling variants to their canonical form.
SPELLING_VARIANTS = {"licence": "license"}


def bigrams(passage: Column) -> Column:
    """Return the distinct word bigrams of a lowercased passage as 64-bit hashes."""

    def hash_bigrams(words: Column) -> Column:
        return F.transform(
            window_starts(words, 2), lambda i: F.xxhash64(words[i], words[i + 1])
        )

    return F.array_distinct(
        bind_once(F.regexp_extract_all(passage, F.lit(r"[\p{L}0-9]+"), 0), hash_bigrams)
    )


def _normalise_text(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _build_template_sets(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    names, texts = ([template[i] for template in templates] for i in (0, 1))
    columns = (F.lit(values).cast("array<string>") for values in (names, texts))
    template_rows = spark.range(1, numPartitions=1).select(
        F.inline(F.arrays_zip(*columns))
    )
    template_sets = template_rows.toDF("license", "text").withColumn(
        "wanted", bigrams(_normalise_text(text_or_empty()))
    )
    return template_sets.filter(F.size("wanted") > 0).drop("text")


def _match_templates(
    docs: DataFrame, templates: Sequence[tuple[str, str]], percent: int
) -> DataFrame:
    """Return the highest ``dice`` per ``row`` and ``license`` among matches meeting the threshold."""
    template_sets = _build_template_sets(docs.sparkSession, templates)
    min_size = F.ceil(F.size("wanted") * percent / (200 - percent))
    max_size = F.floor(F.size("wanted") * (200 - percent) / percent)
    templates_by_size = template_sets.withColumn(
        "size", F.explode(F.sequence(min_size, max_size))
    )
    template_bigrams = sorted(
        {bigram for template in template_sets.collect() for bigram in template.wanted}
    )

    def is_candidate(passage_bigrams: Column) -> Column:
        """Prefilter on the size bound, using overlap with all templates as an upper bound."""
        overlap = F.size(
            F.filter(passage_bigrams, lambda bigram: bigram.isin(template_bigrams))
        )
        return (overlap > 0) & (
            overlap * (200 - percent) >= F.size(passage_bigrams) * percent
        )

    def extract_candidate_sets(text: Column) -> Column:
        passages = F.concat(
            F.array(text), *(F.split(text, pattern) for pattern in PASSAGE_BREAKS)
        )
        return F.filter(F.transform(F.array_distinct(passages), bigrams), is_candidate)

    candidate_set = F.explode(
        bind_once(_normalise_text(text_or_empty()), extract_candidate_sets)
    )
    passages = docs.select("text", row_key().alias("row")).select(
        "row", candidate_set.alias("found")
    )
    overlap = F.size(F.array_intersect("found", "wanted"))
    total_size = F.size("found") + F.size("wanted")
    return (
        passages.join(F.broadcast(templates_by_size), F.size("found") == F.col("size"))
        .filter(200 * overlap >= percent * total_size)
        .groupBy("row", "found")
        .agg(
            F.min(
                F.struct((-2 * overlap / total_size).alias("worse"), "license")
            ).alias("best")
        )
        .groupBy("row", "best.license")
        .agg((-F.min("best.worse")).alias("dice"))
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, the best ``license``, its ``dice`` and all matched ``licenses`` per row.

    ``templates`` holds (licence name, text) pairs. Each passage is assigned the licence of its most
    similar template if the Dice coefficient is at least ``percent`` / 100. Ties are broken by name
    sort order. Rows with no match, including null or empty texts, get an empty ``licenses`` array
    and null ``license`` and ``dice``. Texts are not truncated, duplicate rows and rows with a null
    id are preserved, and other columns are ignored. Empty input produces an empty result.
    """
    per_row = (
        _match_templates(docs, templates, percent)
        .groupBy("row")
        .agg(
            F.min_by("license", F.struct(-F.col("dice"), "license")).alias("license"),
            F.max("dice").alias("dice"),
            F.sort_array(F.collect_list("license")).alias("licenses"),
        )
    )
    return (
        join_lookup(docs.select(row_key().alias("row")), per_row, ["row"])
        .withColumn("licenses", F.coalesce("licenses", F.array()))
        .select("row.doc_id", "license", "dice", "licenses")
    )
