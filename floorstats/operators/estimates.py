"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import (
    MICROS_PER_SECOND,
    bonus_period,
    micros_between,
    period_start,
)
from floorstats.functions.columns import first_match
from floorstats.functions.scans import is_complete, login, move_day
from floorstats.operators.scans import stored_scans
from floorstats.operators.timeline import Timeline
from floorstats.rules import RULES, Rules

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch of this size has a count error of at most 0.03% of its input rows.
_TRACKED_PRODUCTS = 10_000
_PRODUCT_SHARDS = 16


def estimate_distinct_labels(scans: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Estimate distinct label counts per client and bonus period, per client and per period.

    Sketches are built once, at the finest grain, and then merged for the coarser grains.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("lpn"), _HLL_BITS)
    base_sketches = (
        scans.filter(is_complete())
        .groupBy(
            F.upper("product_owner").alias("client"),
            period_start(move_day(), rules).alias("period_start"),
        )
        .agg(F.count("*").alias("rows"), sketch.alias("lpns"))
    )
    grain = first_match(
        {
            "client": F.grouping("period_start") == 1,
            "period": F.grouping("client") == 1,
        },
        otherwise="client_period",
    )
    keys = ["client", "period_start"]
    estimates = base_sketches.groupingSets(
        [keys, ["client"], ["period_start"]], *keys
    ).agg(
        grain.alias("grain"),
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("lpns")).alias("approx_lpns"),
    )
    return estimates.select("grain", *keys, "row_count", "approx_lpns")


def estimate_rate_percentiles(daily: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Estimate daily rate percentiles per bonus period and role, over days with positive hours."""
    rate_hundredths = (F.col("moves_per_hour") * 100).cast("bigint")
    quantiles = _quantile_aggregates(
        rate_hundredths, {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )
    rate_percentiles = (
        (value * F.lit(Decimal("0.01"))).cast("decimal(18,2)").alias(name)
        for name, value in quantiles.items()
    )
    return (
        daily.filter(F.col("effective_hours") > 0)
        .groupBy(*bonus_period("work_day", rules), "job_role")
        .agg(F.count("*").alias("worker_days"), *rate_percentiles)
    )


def estimate_gap_percentiles(scans: DataFrame) -> DataFrame:
    """Estimate percentiles of the gaps between a login's same-day scans, by kind and hour."""
    scan_times = scans.filter(is_complete()).select(
        "kind", login().alias("username"), "moved_at"
    )
    gaps = Timeline(("username", "work_day", "kind"), "moved_at").analyse(
        scan_times.withColumn("work_day", move_day()),
        lambda df, timeline: timeline.with_previous(df.distinct(), "moved_at"),
    )
    quantiles = _quantile_aggregates(
        micros_between("previous.moved_at", "moved_at"),
        {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99},
    )
    gap_percentiles = (
        (value / MICROS_PER_SECOND).alias(name) for name, value in quantiles.items()
    )
    return (
        gaps.filter(F.isnotnull("previous"))
        .groupBy("kind", F.hour("moved_at").alias("hour_of_day"))
        .agg(F.count("*").alias("gaps"), *gap_percentiles)
    )


def estimate_frequent_products(scans: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products with at least ``min_share`` of stored scans, and possibly a few just below.

    Products are sharded by hash, so that no single task merges every sketch.
    """
    share_threshold = 0.9 * min_share
    top_k = math.ceil(1 / share_threshold)
    sketch = F.expr(f"approx_top_k(product, {top_k}, {max(top_k, _TRACKED_PRODUCTS)})")
    shards = (
        stored_scans(scans, "product")
        .filter(F.isnotnull("product"))
        .groupBy(F.pmod(F.xxhash64("product"), _PRODUCT_SHARDS))
        .agg(F.count("*").alias("scans"), sketch.alias("leaders"))
    )
    merged = shards.agg(
        F.sum("scans").alias("total_scans"),
        F.flatten(F.collect_list("leaders")).alias("leaders"),
    )
    candidates = merged.select(
        F.inline("leaders").alias("product", "approx_scans"), "total_scans"
    )
    return candidates.filter(
        F.col("approx_scans") >= share_threshold * F.col("total_scans")
    )


def _quantile_aggregates(
    value: Column, probabilities: Mapping[str, float]
) -> dict[str, Column]:
    """Return named quantile aggregates that share a single sketch of ``value``."""
    sketch = F.percentile_approx(
        value, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return {name: sketch[index] for index, name in enumerate(probabilities)}
