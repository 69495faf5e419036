"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the output of the previous one. All but the last preserve the ``documents``
schema; the last adds ``token_ids`` and ``n_tokens`` and drops ``text``.

The first stage drops null and empty texts, and the second drops duplicate rows. Later stages pass
such rows through when called directly. Texts are never truncated, extra columns and nulls in other
columns are preserved, and empty input produces empty output.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Rerun the same command to resume.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from floorstats.llm import bpe
from floorstats.llm.corpus import read_benchmark, use_small_batches
from floorstats.llm.decontamination import drop_contaminated
from floorstats.llm.near_duplicates import drop_near_duplicates
from floorstats.llm.quality import drop_low_quality
from floorstats.llm.secret_scan import redact_secrets
from floorstats.llm.staging import run_stages
from floorstats.session import build_session
from floorstats.sources.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    use_small_batches(spark)
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids. Reversible with ``bpe.decode``."""
    use_small_batches(spark)
    return bpe.encode(docs, bpe.load_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each in the checkpoint directory."""
    receipts = run_stages(spark, STAGES, sf_dir, scratch_folder(spark, "pipeline"))
    return spark.read.parquet(receipts[-1].path)


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into clean token ids."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="shared folder for the stages' outputs and receipts"
    )
    args = parser.parse_args(argv)
    for receipt in run_stages(build_session(), STAGES, args.data_dir, args.output_dir):
        print(receipt.stage, receipt.rows, receipt.path, sep="\t")


if __name__ == "__main__":
    main()
