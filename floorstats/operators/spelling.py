"""Find all pairs of names within an edit distance of two, without a cross join.

Each name is split into a fixed number of blocks. Two edits change at most two blocks, so the
remaining text appears unchanged in the other name, shifted by at most two characters. A hash of
that text, the signature, is the join key. It gives no false negatives regardless of name length,
and few false positives because it covers most of the name.

Names that share most of their text, such as numbered logins, create hot signatures that skew the
join. These names are joined on variants with up to two characters deleted instead, which are shared
only by names a few edits apart.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.operators.lookups import join_lookup
from floorstats.sources.inputs import union_by_name
from floorstats.sources.scratch import spool

MAX_EDITS = 2

_BLOCKS = 8
_FEW_PAIRS = 1_000
_BLOCK_PAIRS = list(combinations(range(_BLOCKS), 2))
_LENGTH_DELTAS = range(-MAX_EDITS, MAX_EDITS + 1)
# Possible length changes of the two edited blocks.
_LENGTH_DELTA_PAIRS = [
    (a, b)
    for a in _LENGTH_DELTAS
    for b in _LENGTH_DELTAS
    if abs(a) + abs(b) <= MAX_EDITS
]


def find_fuzzy_matches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Fuzzy join two single-column DataFrames on a Levenshtein ``distance`` of at most 2.

    ``right`` generates more signatures per row than ``left``, so it should be the smaller input.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    sides = _generate_signatures(left, [(0, 0)]), _generate_signatures(
        right, _LENGTH_DELTA_PAIRS
    )
    hot_signatures = _find_hot_signatures(*sides)
    if not hot_signatures.isEmpty():
        sides = tuple(_replace_hot_signatures(side, hot_signatures) for side in sides)
    # Force a sort-merge join: Spark's size estimate ignores the row expansion, so it may broadcast.
    candidates = sides[0].join(sides[1].hint("merge"), "signature")
    return _within_reach(candidates.select(left_col, right_col))


def _within_reach(pairs: DataFrame) -> DataFrame:
    with_distance = pairs.withColumn(
        "distance", F.levenshtein(*pairs.columns, threshold=MAX_EDITS)
    )
    return with_distance.filter(F.col("distance") >= 0).distinct()


def _find_hot_signatures(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find signatures whose candidate pairs would cost more than their names' deletion variants."""
    left_col = left.columns[0]
    right_col = right.columns[0]
    estimated_variants = F.sum(
        F.pow(F.length(F.coalesce(left_col, right_col)) + 1, 2) / 2
    )
    excess_cost = F.count(left_col) * F.count(right_col) - estimated_variants / _BLOCKS
    signature_costs = (
        union_by_name(left, right).groupBy("signature").agg(excess_cost.alias("excess"))
    )
    return spool(
        signature_costs.filter(F.col("excess") > _FEW_PAIRS).select("signature")
    )


def _replace_hot_signatures(
    signatures: DataFrame, hot_signatures: DataFrame
) -> DataFrame:
    """Replace hot signatures with hashes of the name with up to two characters deleted."""
    name_col = signatures.columns[0]
    end_pos = F.length(name_col) + 2
    first_pos = F.col("first")
    second_pos = F.col("second")
    deletion_variant = F.concat(
        F.substring(name_col, F.lit(1), first_pos - 1),
        F.substring(name_col, first_pos + 1, second_pos - first_pos - 1),
        F.substring(name_col, second_pos + 1, end_pos),
    )
    variant_signatures = (
        join_lookup(signatures, hot_signatures, ["signature"], "left_semi")
        .select(name_col)
        .distinct()
        .withColumn("first", F.explode(F.sequence(F.lit(1), end_pos - 1)))
        .withColumn("second", F.explode(F.sequence(first_pos + 1, end_pos)))
        .select(name_col, F.xxhash64(deletion_variant).alias("signature"))
    )
    return union_by_name(
        variant_signatures.distinct(),
        join_lookup(signatures, hot_signatures, ["signature"], "left_anti"),
    )


def _generate_signatures(
    names: DataFrame, delta_pairs: list[tuple[int, int]]
) -> DataFrame:
    """Generate one hash per name, pair of edited blocks and pair of length deltas."""
    (name_col,) = names.columns
    cases_sql = ", ".join(
        f"struct{(*block_pair, *delta_pair)}"
        for block_pair in _BLOCK_PAIRS
        for delta_pair in delta_pairs
    )
    expanded = names.select(
        name_col,
        F.inline(F.expr(f"array({cases_sql})")).alias(
            "first", "second", "first_gain", "second_gain"
        ),
    )
    first_block = F.col("first")
    second_block = F.col("second")
    first_delta = F.col("first_gain")
    total_delta = first_delta + F.col("second_gain")
    unedited_length = F.length(name_col) - total_delta

    def slice_blocks(start_block: Column, stop_block: Column, offset: Column) -> Column:
        start_pos, end_pos = (
            F.floor(block * unedited_length / _BLOCKS)
            for block in (start_block, stop_block)
        )
        return F.substring(name_col, start_pos + offset + 1, end_pos - start_pos)

    signature = F.xxhash64(
        unedited_length,
        first_block,
        second_block,
        slice_blocks(F.lit(0), first_block, F.lit(0)),
        slice_blocks(first_block + 1, second_block, first_delta),
        slice_blocks(second_block + 1, F.lit(_BLOCKS), total_delta),
    )
    return expanded.select(name_col, signature.alias("signature"))
