"""Skew handling: process keys that are too large for one task with a separate plan.

Several steps on the same key, such as deduplicating, sorting and aggregating, need only one
shuffle if the rows are partitioned by that key first. That is safe for all but the hot keys, which
a cheap count detects up front. Both plans give the same result, and every row takes one of them.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Count keys in 2^12 hash buckets, so that each task emits at most that many partial counts.
_BUCKET_BITS = 12
# A bucket is hot if it exceeds the mean by this share of a shuffle partition and by this many rows.
_PARTITION_SHARE = 0.5
_MIN_EXCESS_ROWS = 10_000
# A task can sort or group this many rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 400_000
_MIN_ROWS_PER_TASK = 10_000

Transform = Callable[[DataFrame], DataFrame]


def transform_per_key(
    rows: DataFrame,
    key: Sequence[str],
    work: Transform,
    hot_work: Transform | None = None,
) -> DataFrame:
    """Apply ``work``, which must process each key independently, with a single shuffle.

    Rows with hot keys skip the repartition and go through ``hot_work`` (``work`` by default),
    where each step shuffles by its own finer-grained keys.
    """
    is_hot = hot_keys(rows, key)
    row_count = rows.count()

    def repartition_by_key(df: DataFrame) -> DataFrame:
        if row_count <= ROWS_PER_TASK:
            return df.repartition(*key)
        return df.repartition(
            estimate_num_partitions(rows.sparkSession, row_count), *key
        )

    if is_hot is None:
        return work(repartition_by_key(rows))
    non_hot_result = work(repartition_by_key(rows.filter(~is_hot)))
    return non_hot_result.unionByName((hot_work or work)(rows.filter(is_hot)))


def estimate_num_partitions(spark: SparkSession, size: int) -> int:
    """Estimate how many partitions ``size`` rows need to use the cores and fit in task memory.

    By default, Spark caps the number of partitions and sizes them by compressed bytes, so the
    number of rows per task grows with the table.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, size // _MIN_ROWS_PER_TASK)
    return max(math.ceil(size / ROWS_PER_TASK), parallelism, 1)


def hot_keys(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching all keys in hot hash buckets, or None if there are none."""
    return get_count_and_hot_keys(rows, key)[1]


def get_count_and_hot_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[int, Column | None]:
    """Return the row count and the ``hot_keys`` predicate, computed in a single pass."""
    bucket_expr = f"shiftrightunsigned(xxhash64({', '.join(key)}), {64 - _BUCKET_BITS})"
    bucket_counts = dict(rows.groupBy(F.expr(bucket_expr)).count().collect())
    total = sum(bucket_counts.values())
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_size = min(total / num_partitions, ROWS_PER_TASK)
    threshold = total / 2**_BUCKET_BITS + max(
        _PARTITION_SHARE * partition_size, _MIN_EXCESS_ROWS
    )
    hot_buckets = sorted(
        bucket for bucket, count in bucket_counts.items() if count > threshold
    )
    return total, (
        F.expr(f"{bucket_expr} IN ({', '.join(map(str, hot_buckets))})")
        if hot_buckets
        else None
    )
