"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorstats.sources.scratch import spool

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Broadcast up to this many fixed-width keys to avoid shuffling document text.
BROADCAST_KEYS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to 4 MB, unless the session already sets it.

    The operators process no more than that at once, and several copies of a batch are held in
    memory during transfer to Python.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if there are fewer files than cores."""
    use_small_batches(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if len(docs.inputFiles()) < parallelism
        else docs
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items, with ``item_id`` and ``text`` columns."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Return a deterministic row key that distinguishes texts with the same or a null id."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions across CASE branches or inside lambdas, so an
    array used in a lambda would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def window_starts(array_col: Column, width: int | Column) -> Column:
    """Return the zero-based start index of each sliding window of ``width`` array elements."""
    last_start = F.size(array_col) - width
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_and_cleanup(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and clean up upstream shuffle files.

    Executor loss then does not recompute earlier steps, and peak disk usage is bounded by the
    job's largest step.
    """
    with freeing_shuffles(rows.sparkSession):
        return spool(rows)


def filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Apply a ``semi`` or ``anti`` join with single-column ``keys``, broadcasting them if few."""
    keys_df = checkpoint_and_cleanup(keys.toDF(unique_column_name(docs, "listed_key")))
    if keys_df.count() <= BROADCAST_KEYS:
        keys_df = F.broadcast(keys_df)
    return docs.join(keys_df, key == F.col(keys_df.columns[0]), how)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = unique_column_name(rows, "fields")
    struct_df = rows.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
