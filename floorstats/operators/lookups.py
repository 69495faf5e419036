"""Lookup joins and key prefilters for large tables that stay safe as the smaller side grows."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.columns import ColumnOrName
from floorstats.sources.scratch import materialize

# Maximum number of rows whose 8-byte key hashes are broadcast.
BROADCAST_HASHES = 2_000_000
# Keys per 64-bit word for Bloom filter false positive rates of about 1% and 50%, respectively.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32
_MIN_WORDS = 1_024
# A one-word broadcast row is mostly overhead. Blocks fit four times the words in the same memory.
_WORDS_PER_BLOCK = 16
_BLOCK_GAIN = 4


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` many-to-one to an aggregate, allowing Spark to split skewed join keys.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle, and an
    aggregate on the join key does not. Rebalancing it restores that and gives Spark accurate size
    statistics, so that it is broadcast exactly when it is small enough.
    """
    return rows.join(lookup.hint("rebalance"), list(key), how)


def can_prefilter(size: int) -> bool:
    """Return whether ``size`` lookup rows are few enough for ``prefilter_by_keys`` to broadcast."""
    return size <= BROADCAST_HASHES


def prefilter_by_keys(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[ColumnOrName],
    size: int | None = None,
) -> DataFrame:
    """Prefilter ``rows`` to the keys in ``lookup``. The result may include false positives.

    A broadcast semi join on key hashes filters before any shuffle. If ``lookup`` is too large,
    ``rows`` is returned unfiltered. Pass the row count of ``lookup`` as ``size`` to skip a count.
    """
    if not can_prefilter(lookup.count() if size is None else size):
        return rows
    hashes = F.broadcast(lookup.select(F.xxhash64(*key).alias("wanted_hash")))
    return rows.join(hashes, F.xxhash64(*key) == F.col("wanted_hash"), "left_semi")


def bloom_filter_by_keys(
    rows: DataFrame, lookup: DataFrame, key: Sequence[ColumnOrName], size: int
) -> DataFrame:
    """Like ``prefilter_by_keys``, for ``rows`` that outnumber even a large lookup of ``size`` rows.

    Key hashes are added to a Bloom filter, where each sets three bits of one word. Filtering is
    skipped only if the largest filter that can be broadcast would be saturated.
    """
    return _bloom_split(rows, lookup, key, size, BROADCAST_HASHES)[0]


def bloom_split_by_keys(
    rows: DataFrame, lookup: DataFrame, key: Sequence[ColumnOrName], size: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible Bloom filter matches and non-matches. Equal keys stay together.

    Use when false positives are costly: the filter may be larger than in ``bloom_filter_by_keys``.
    """
    return _bloom_split(rows, lookup, key, size, _BLOCK_GAIN * BROADCAST_HASHES)


def _bloom_split(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[ColumnOrName],
    size: int,
    max_words: int,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` with a Bloom filter, packing its words into blocks if there are too many."""
    if size >= _MAX_KEYS_PER_WORD * max_words:
        return rows, rows.limit(0)
    num_words = min(size // _KEYS_PER_WORD + _MIN_WORDS, max_words)
    block_size = 1 if num_words <= BROADCAST_HASHES else _WORDS_PER_BLOCK
    key_hash = F.xxhash64(*key)
    block = F.pmod(key_hash, math.ceil(num_words / block_size))
    slot = F.pmod(F.shiftright(key_hash, 40), block_size)
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    one = F.lit(1).cast("bigint")
    mask = reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, pos) for pos in positions)
    )
    words = (
        F.bit_or(F.when(slot == n, mask)).alias(f"word_{n}") for n in range(block_size)
    )
    blocks = materialize(lookup.groupBy(block.alias("block")).agg(*words))
    word = F.coalesce(
        *(F.when(slot == n, F.col(f"word_{n}")) for n in range(block_size)), F.lit(0)
    )
    might_contain = (block == F.col("block")) & (word.bitwiseAND(mask) == mask)
    candidates = rows.join(F.broadcast(blocks), might_contain, "left_semi")
    return candidates, rows.join(F.broadcast(blocks), might_contain, "left_anti")
