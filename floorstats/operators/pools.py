"""Monthly bonus pools, derived from billed pallets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import BONUS_PERIOD_KEY, bonus_period
from floorstats.functions.columns import coalesce_zero, fill_nulls_with_zero
from floorstats.functions.money import bonus_pool, pallet_rate
from floorstats.operators.credits import filter_flow_lines, logged_pallet_aggregates
from floorstats.operators.edits import (
    EDIT_ORDER,
    invalid_period_reasons,
    add_reject_reason,
)
from floorstats.operators.timeline import SlottedTimeline
from floorstats.rules import RULES, Rules
from floorstats.sources.inputs import union_by_name


def validate_pool_edits(edits: DataFrame) -> DataFrame:
    return add_reject_reason(edits, invalid_period_reasons())


def bonus_pools(edits: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return each month's latest billed pallet count, with the resulting rate and pool."""
    months = edits.groupBy(*BONUS_PERIOD_KEY).agg(
        F.max_by("billed_pallets", F.struct(*EDIT_ORDER)).alias("billed_pallets"),
        F.min("edited_at").alias("created_at"),
        F.max("edited_at").alias("updated_at"),
    )
    return months.select(
        *BONUS_PERIOD_KEY,
        "billed_pallets",
        pallet_rate("billed_pallets", rules).alias("pallet_rate"),
        bonus_pool("billed_pallets", rules).alias("pool"),
        "created_at",
        "updated_at",
    )


def get_pools_as_of(
    lookup_times: DataFrame, edits: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return each month's ``pool`` as of every ``edited_at`` in ``lookup_times`` or ``edits``.

    Lookups and edits are unioned into one timeline per month, which avoids joining each lookup to
    every edit of its month.
    """
    event_key = (*BONUS_PERIOD_KEY, "edited_at")
    edit_events = edits.select(
        *event_key, F.struct(*EDIT_ORDER, "billed_pallets").alias("edit")
    )
    grouped = union_by_name(edit_events, lookup_times.select(*event_key)).groupBy(
        *event_key
    )
    events = grouped.agg(F.max("edit").alias("edit"))
    forward_filled = SlottedTimeline(BONUS_PERIOD_KEY, "edited_at").with_running_max(
        events, "latest", F.col("edit")
    )
    return forward_filled.select(
        *event_key, bonus_pool("latest.billed_pallets", rules).alias("pool")
    )


def compare_billed_and_logged(
    pools: DataFrame, log: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Reconcile each period's manually entered billed pallets against the manual log."""
    flow_lines = filter_flow_lines(log).filter(F.isnotnull("work_day"))
    logged = flow_lines.groupBy(*bonus_period("work_day", rules)).agg(
        *logged_pallet_aggregates()
    )
    total_logged = coalesce_zero("logged_in") + coalesce_zero("logged_out")
    return pools.join(logged, list(BONUS_PERIOD_KEY), "full").select(
        *BONUS_PERIOD_KEY,
        "billed_pallets",
        *fill_nulls_with_zero(["logged_in", "logged_out"]),
        (F.col("billed_pallets") - total_logged).alias("difference"),
        F.col("pallet_rate").alias("billed_rate"),
        pallet_rate(total_logged, rules).alias("logged_rate"),
    )
