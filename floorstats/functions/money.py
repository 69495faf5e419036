"""Bonus pool and payout calculations using exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorstats.functions.columns import ColumnOrName, as_column
from floorstats.rules import RULES, Rules


def pallet_rate(pallets: ColumnOrName, rules: Rules = RULES) -> Column:
    """Return the per-pallet rate for the count's tier, or null if the count is null."""
    count = as_column(pallets)
    rate = F.when(count.isNull(), None)
    for max_pallets, tier_rate in rules.pallet_tiers:
        rate = rate.when(count <= max_pallets, tier_rate)
    return rate.otherwise(rules.top_pallet_rate).cast("decimal(6,0)")


def bonus_pool(pallets: ColumnOrName, rules: Rules = RULES) -> Column:
    """Compute the pool by applying the month's tier rate to all pallets; tiers are not marginal."""
    return (as_column(pallets) * pallet_rate(pallets, rules)).cast("decimal(12,0)")


def staff_payout() -> Column:
    """Return the compliance-weighted pool share, minus deduction, plus gift. May be negative."""
    base_payout = F.col("pool") * F.col("pool_share") * F.col("compliance")
    return F.round(base_payout - F.col("deduction") + F.col("gift"), 2).cast(
        "decimal(18,2)"
    )
