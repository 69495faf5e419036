"""Deduplication to one row per key.

These functions use aggregates rather than windows: each task partially aggregates its rows before
the shuffle, so a heavily skewed key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.operators.hot_keys import (
    get_count_and_hot_keys,
    estimate_num_partitions,
)
from floorstats.operators.lookups import bloom_split_by_keys
from floorstats.sources.scratch import spool

# With ten billion keys, about 1% of them have a hash collision at this length.
_HASH_BITS = 40


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Null is treated as a regular key."""
    return _select_row_per_key(rows, key, order, F.min)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` for each key. Null is treated as a regular key."""
    return _select_row_per_key(rows, key, order, F.max)


def first_per_key_in_ranges(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply ``first_per_key`` to mostly unique keys, range-partitioning the result by key.

    Map-side aggregation would sort whole input splits for little gain, so it is only used for hot
    keys. The input is read several times: to count rows, to sample range bounds and to shuffle.
    """
    row_count, is_hot = get_count_and_hot_keys(rows, key)
    if is_hot is not None:
        rows = rows.filter(~is_hot).unionByName(
            first_per_key(rows.filter(is_hot), key, order)
        )
    partitioned = rows.repartitionByRange(
        estimate_num_partitions(rows.sparkSession, row_count), *key
    )
    return first_per_key(partitioned, key, order)


def first_per_key_in_place(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply ``first_per_key`` to wide rows with mostly unique keys, without shuffling most rows.

    Only a short hash of each key is shuffled. A unique hash implies a unique key. The remaining
    rows are spooled and deduplicated on the actual key, so hash collisions cannot drop rows.
    """
    hashed = rows.withColumn(
        "key_hash", F.shiftrightunsigned(F.xxhash64(*key), 64 - _HASH_BITS)
    )
    duplicate_hashes = spool(_find_duplicate_keys(hashed.select("key_hash")), "zstd")
    candidates, unique_rows = bloom_split_by_keys(
        hashed, duplicate_hashes, ["key_hash"], duplicate_hashes.count()
    )
    deduplicated = first_per_key_in_ranges(
        spool(candidates.drop("key_hash"), "zstd"), key, order
    )
    return unique_rows.drop("key_hash").unionByName(deduplicated)


def _find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that occur more than once. Only hot keys are counted before the shuffle."""
    row_count, is_hot = get_count_and_hot_keys(keys, keys.columns)
    non_hot_keys = keys if is_hot is None else keys.filter(~is_hot)
    partitioned = non_hot_keys.repartition(
        estimate_num_partitions(keys.sparkSession, row_count), *keys.columns
    )
    counts = partitioned.groupBy(keys.columns).count()
    if is_hot is not None:
        counts = counts.unionByName(keys.filter(is_hot).groupBy(keys.columns).count())
    return counts.filter("count > 1").drop("count")


def _select_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [
        name for name in rows.columns if name not in key and name not in order
    ]
    selected = rows.groupBy(*key).agg(
        agg_func(F.struct(*order, *other_cols)).alias("picked")
    )
    return selected.select(
        *(name if name in key else f"picked.{name}" for name in rows.columns)
    )
