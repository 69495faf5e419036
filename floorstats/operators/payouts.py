"""Allocation of bonus pools to staff and workers, and bonus period summaries."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import BONUS_PERIOD_KEY
from floorstats.functions.columns import coalesce_zero, fill_nulls_with_zero
from floorstats.functions.money import staff_payout
from floorstats.operators.attendance import WeeklySchedule
from floorstats.operators.lookups import join_lookup
from floorstats.operators.order_statistics import with_row_numbers
from floorstats.operators.ranking import bonus_ranking, compute_period_totals
from floorstats.operators.staff import EVALUATION_KEY
from floorstats.rules import RULES, Rules
from floorstats.sources.inputs import union_by_name

# Multipliers applied to the moves of the workers ranked first, second and third.
TOP_RANK_WEIGHTS = (Decimal("1.30"), Decimal("1.20"), Decimal("1.10"))


def staff_sheet(
    staff: DataFrame, evaluations: DataFrame, pools: DataFrame
) -> DataFrame:
    """Compute the payout of each active staff member for each month with a pool.

    An evaluation supplies its own pool snapshot; without one, the month's pool is paid at full
    compliance. The pools, at most one per calendar month, are sent to every task as a single array.
    """
    months = (
        pools.agg(F.collect_list(F.struct(*BONUS_PERIOD_KEY, "pool")))
        .scalar()
        .alias("months")
    )
    share = coalesce_zero("pool_share").cast("decimal(7,6)").alias("pool_share")
    active_staff = staff.filter("active_flag").select(
        "staff_id", "full_name", "cost_center", share, months
    )
    staff_months = active_staff.select("*", F.inline("months")).drop("months")
    sheet = staff_months.join(evaluations, list(EVALUATION_KEY), "left").select(
        *EVALUATION_KEY,
        "full_name",
        "cost_center",
        "pool_share",
        F.isnotnull("updated_at").alias("evaluated"),
        coalesce_zero(F.coalesce("pool_applied", "pool")).alias("pool"),
        F.coalesce("compliance", F.lit(Decimal("1.00"))).alias("compliance"),
        *fill_nulls_with_zero(["deduction"]),
        coalesce_zero(F.when(F.col("gift_eligible"), F.col("gift_applied"))).alias(
            "gift"
        ),
    )
    return sheet.withColumn("payout", staff_payout())


def compute_worker_payouts(
    daily: DataFrame,
    schedule: DataFrame,
    pools: DataFrame,
    rank_weights: Sequence[Decimal] = TOP_RANK_WEIGHTS,
    rules: Rules = RULES,
) -> DataFrame:
    """Split each month's pool among the ranked workers in proportion to their points.

    Points are moves times the worker's factor (1 if unset), times their attendance rate over the
    period's scheduled days, times the ``rank_weights`` entry for their rank. Payouts are never
    negative, and a month's payouts sum to its pool to the cent, unless no worker has any
    points. The formula is a proposal: the warehouse has not defined one for workers.
    """
    weekly_schedule = WeeklySchedule(schedule)
    with_attendance = daily.withColumn(
        "days_present", weekly_schedule.includes("work_day").cast("int")
    )
    totals = compute_period_totals(
        with_attendance, rules, also=["days_present"], labels=["full_name", "factor"]
    )
    period_start = F.make_date(*BONUS_PERIOD_KEY, F.lit(rules.period_start_day))
    ranked = bonus_ranking(totals).withColumn(
        "scheduled_days",
        weekly_schedule.count_between(period_start, F.add_months(period_start, 1)),
    )
    scored = ranked.join(
        pools.select(*BONUS_PERIOD_KEY, "pool"), list(BONUS_PERIOD_KEY), "left"
    ).select(
        *BONUS_PERIOD_KEY,
        "username",
        "full_name",
        "total_moves",
        "bonus_rank",
        "factor",
        "scheduled_days",
        (F.col("scheduled_days") - F.col("days_present")).alias("days_absent"),
        _points(rank_weights).alias("points"),
        F.greatest("pool", F.lit(0)).cast("decimal(12,0)").alias("pool"),
    )
    return _allocate_payouts(scored)


def _points(rank_weights: Sequence[Decimal]) -> Column:
    weight = F.lit(Decimal("1.00"))
    for rank, multiplier in enumerate(rank_weights, start=1):
        weight = F.when(F.col("bonus_rank") == rank, F.lit(multiplier)).otherwise(
            weight
        )
    factor = F.greatest(F.coalesce("factor", F.lit(1)), F.lit(0)).cast("decimal(3,2)")
    weighted_moves = (
        F.greatest("total_moves", F.lit(0)).cast("decimal(14,0)") * factor * weight
    )
    present = F.col("days_present").cast("decimal(2,0)")
    scheduled = F.col("scheduled_days").cast("decimal(2,0)")
    return F.coalesce(
        F.try_divide(weighted_moves * present, scheduled), weighted_moves
    ).cast("decimal(18,2)")


def _allocate_payouts(scored: DataFrame) -> DataFrame:
    """Add ``payout``, allocating cents in proportion to points by the largest remainder method."""
    total_points = scored.groupBy(*BONUS_PERIOD_KEY).agg(
        F.sum("points").alias("all_points")
    )
    allocations = join_lookup(scored, total_points, BONUS_PERIOD_KEY).withColumns(
        {
            "cents": coalesce_zero(
                F.expr("pool * 100 * points DIV nullif(all_points, 0)")
            ),
            "remainder": F.expr("pool * 100 * points % nullif(all_points, 0)"),
        }
    )
    ranked = with_row_numbers(
        allocations, [*BONUS_PERIOD_KEY, F.desc("remainder"), "username"], "turn"
    )
    leftover_cents = F.max(
        F.when(F.col("all_points") > 0, F.col("pool") * 100)
    ) - F.sum("cents")
    cutoffs = ranked.groupBy(*BONUS_PERIOD_KEY).agg(
        (F.min("turn") + leftover_cents).alias("first_without")
    )
    cents = F.col("cents") + coalesce_zero(
        (F.col("turn") < F.col("first_without")).cast("int")
    )
    payout = (cents * F.lit(Decimal("0.01"))).cast("decimal(18,2)").alias("payout")
    return join_lookup(ranked, cutoffs, BONUS_PERIOD_KEY).select(
        *scored.columns, payout
    )


def summarize_periods(
    pools: DataFrame, ranking: DataFrame, staff_payouts: DataFrame
) -> DataFrame:
    """Return one summary row for each period with a pool or a ranked worker."""
    worker_totals = ranking.groupBy(*BONUS_PERIOD_KEY).agg(
        F.count("*").alias("workers"),
        F.sum("total_moves").alias("total_moves"),
        F.min(F.when(F.col("bonus_rank") == 1, F.col("username"))).alias("top_worker"),
    )
    staff_totals = staff_payouts.groupBy(*BONUS_PERIOD_KEY).agg(
        F.count("*").alias("staff_paid"),
        F.count_if("evaluated").alias("staff_evaluated"),
        F.sum("payout").alias("staff_payout"),
    )
    return (
        pools.join(worker_totals, list(BONUS_PERIOD_KEY), "full")
        .join(staff_totals, list(BONUS_PERIOD_KEY), "left")
        .select(
            *BONUS_PERIOD_KEY,
            "billed_pallets",
            "pool",
            *fill_nulls_with_zero(["workers", "total_moves"]),
            "top_worker",
            *fill_nulls_with_zero(["staff_paid", "staff_evaluated", "staff_payout"]),
        )
    )


def combine_ranks_and_payouts(
    ranking: DataFrame, staff_payouts: DataFrame
) -> DataFrame:
    """Union worker ranks and staff payouts into one table, tagged by ``section``."""
    workers = ranking.withColumns(
        {"section": F.lit("worker"), "person": F.col("username")}
    )
    staff_id = F.col("staff_id").cast("string")
    staff = staff_payouts.withColumns({"section": F.lit("staff"), "person": staff_id})
    value_cols = ("total_moves", "bonus_rank", "payout", "run_no")
    return union_by_name(workers, staff).select(
        *BONUS_PERIOD_KEY, "section", "person", "full_name", *value_cols
    )
