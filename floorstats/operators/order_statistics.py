"""Exact ranks, row numbers and medians of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorstats.sources.scratch import materialize

_VALUES_PER_BAND_BITS = 22
# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


def with_ranks(
    rows: DataFrame, group_cols: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Add a descending rank per group for each ``{name: integer column}``, with gaps after ties.

    Only a group's distinct values are sorted together. Their cardinality is low: the absolute
    values of ``k`` distinct integers sum to at least about ``k * k / 4``.
    """
    rows = materialize(rows)
    ranked = rows
    for rank_col, value_col in ranks.items():
        running_count = F.sum("count").over(
            Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
        )
        rank = (running_count - F.col("count") + 1).alias(rank_col)
        value_ranks = (
            rows.groupBy(*group_cols, value_col)
            .count()
            .select(*group_cols, value_col, rank)
        )
        ranked = ranked.join(value_ranks, [*group_cols, value_col])
    return ranked.select(*rows.columns, *ranks)


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers using a distributed sort. ``order`` must have no ties."""
    local_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    indexed = materialize(
        rows.orderBy(*order).withColumns(
            {"_block": F.spark_partition_id(), output_col: local_index}
        )
    )
    sizes = dict(indexed.groupBy("_block").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_block]"
    )
    return indexed.withColumn(output_col, partition_offset + F.col(output_col)).drop(
        "_block"
    )


def compute_medians(counts: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` from one ``count`` row per non-null integer value.

    Values are first counted in equal-width bands. Only the one or two bands that contain the
    median are then sorted by value.
    """
    banded = counts.withColumn("band", F.shiftright(value_col, _VALUES_PER_BAND_BITS))
    group_window = Window.partitionBy(group_col)
    count_before = F.col("through") - F.col("count")
    contains_median = (2 * F.col("through") >= F.col("size")) & (
        2 * count_before <= F.col("size")
    )

    band_counts = banded.groupBy(group_col, "band").agg(F.sum("count").alias("count"))
    median_bands = band_counts.withColumns(
        {
            "through": F.sum("count").over(group_window.orderBy("band")),
            "size": F.sum("count").over(group_window),
        }
    ).filter(contains_median)
    candidates = banded.join(
        median_bands.select(group_col, "band", "size", count_before.alias("skipped")),
        [group_col, "band"],
    )
    band_window = Window.partitionBy(group_col, "band").orderBy(value_col)
    return (
        candidates.withColumn(
            "through", F.col("skipped") + F.sum("count").over(band_window)
        )
        .filter(contains_median)
        .groupBy(group_col)
        .agg(F.avg(value_col).alias("median"))
    )
