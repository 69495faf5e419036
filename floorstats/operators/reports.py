"""Reports that compare workers, roles and equipment, built from daily productivity rows."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from floorstats.functions.clock import month_start
from floorstats.functions.columns import first_match, coalesce_zero, sum_columns
from floorstats.functions.measures import (
    MEASURES_AND_TOTAL,
    WORKER_DAY_KEY,
    moves_per_hour,
    sum_effective_hours,
)
from floorstats.operators.productivity import drop_undated_rows
from floorstats.sources.scratch import materialize


def compute_worker_totals(daily: DataFrame) -> DataFrame:
    """Compute each worker's totals, hourly rate and best day, taking the earliest day on a tie."""
    best_day_order = F.struct("moves_per_hour", -F.unix_date("work_day"))
    totals = daily.groupBy("username").agg(
        *(F.max_by(name, "work_day").alias(name) for name in ("full_name", "job_role")),
        F.count("*").alias("days"),
        *sum_columns(MEASURES_AND_TOTAL),
        sum_effective_hours(),
        F.max_by("work_day", best_day_order).alias("best_day"),
        F.max("moves_per_hour").alias("best_rate"),
    )
    best_day_cols = ("best_day", "best_rate")
    rate = moves_per_hour().alias("moves_per_hour")
    return totals.select(*totals.drop(*best_day_cols).columns, rate, *best_day_cols)


def roll_up_productivity(daily: DataFrame) -> DataFrame:
    """Roll up by month, role and equipment. ``grain`` distinguishes subtotals from null values."""
    levels = ("month_start", "job_role", "equipment")
    # Pre-aggregate to one row per worker and month, since rollup replicates rows for every grain.
    worker_months = (
        drop_undated_rows(daily)
        .withColumn("month_start", month_start("work_day"))
        .groupBy(*levels, "username")
        .agg(
            F.count("*").alias("worker_days"),
            *sum_columns(["total_moves"]),
            sum_effective_hours(),
        )
    )
    subtotal_flags = (F.grouping(level) == 1 for level in levels)
    grain = first_match(
        dict(zip(("all", "month", "role"), subtotal_flags)), otherwise="equipment"
    )
    groups = worker_months.rollup(*levels).agg(
        grain.alias("grain"),
        F.count_distinct("username").alias("workers"),
        *sum_columns(["worker_days", "total_moves"]),
        sum_effective_hours(),
    )
    return groups.select(
        "grain", *groups.drop("grain").columns, moves_per_hour().alias("moves_per_hour")
    )


def compute_rolling_rates(daily: DataFrame) -> DataFrame:
    """Compute rolling rates over 28 calendar days for each worker and for their role."""
    dated_rows = materialize(
        drop_undated_rows(daily).select(
            *WORKER_DAY_KEY, "job_role", "total_moves", "effective_hours"
        )
    )
    worker_window = _rolling_28_day_window("username")
    role_window = _rolling_28_day_window("job_role")
    # Pre-aggregate by role and day so that role windows, like worker windows, hold one row per day.
    role_rates = (
        dated_rows.groupBy("job_role", "work_day")
        .agg(*sum_columns(["total_moves"]), sum_effective_hours())
        .select(
            F.col("job_role").alias("role"),
            F.col("work_day").alias("day"),
            moves_per_hour(*_sum_moves_and_hours(role_window)).alias("role_rate_28"),
        )
    )
    moves, hours = _sum_moves_and_hours(worker_window)
    worker_rates = dated_rows.select(
        *WORKER_DAY_KEY,
        "job_role",
        F.count("*").over(worker_window).alias("days_28"),
        moves.alias("moves_28"),
        hours.alias("hours_28"),
    ).withColumn("rate_28", moves_per_hour("moves_28", "hours_28"))
    join_condition = F.col("job_role").eqNullSafe(F.col("role")) & (
        F.col("work_day") == F.col("day")
    )
    return worker_rates.join(role_rates, join_condition).drop("role", "day")


def _rolling_28_day_window(partition_col: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_col)
        .orderBy(F.unix_date("work_day"))
        .rangeBetween(-27, 0)
    )


def _sum_moves_and_hours(window: WindowSpec) -> tuple[Column, Column]:
    hours = coalesce_zero(F.sum("effective_hours").over(window)).cast("decimal(18,2)")
    return F.sum("total_moves").over(window), hours
