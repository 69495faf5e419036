"""Moves per effective hour for every active worker, by day and by week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import calendar_parts, week_start
from floorstats.functions.columns import sum_columns
from floorstats.functions.measures import (
    MEASURES_AND_TOTAL,
    WORKER_DAY_KEY,
    effective_hours,
    moves_per_hour,
    sum_effective_hours,
    total_moves,
)
from floorstats.functions.scans import login
from floorstats.operators.credits import compute_pallet_credits, compute_scan_credits
from floorstats.operators.scans import get_counted_scans
from floorstats.rules import ACTIVE, RULES, Rules
from floorstats.sources.inputs import union_by_name

WORKER_LABELS = ("full_name", "job_role", "equipment", "factor")


def daily_productivity(
    scans: DataFrame,
    log: DataFrame,
    workers: DataFrame,
    aliases: DataFrame,
    schedule: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """Compute each active worker's scans, logged pallets and rate for each day with activity."""
    return compute_daily_rates(
        compute_login_activity(scans, log, aliases, rules), workers, schedule
    )


def compute_login_activity(
    scans: DataFrame, log: DataFrame, aliases: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Compute the four measures per login and day, including logins with no active worker."""
    pallet_credits = compute_pallet_credits(log, aliases, rules).drop("credits")
    return worker_days(
        compute_scan_credits(get_counted_scans(scans, rules)), pallet_credits
    )


def worker_days(*credits: DataFrame) -> DataFrame:
    """Sum every measure of several credit tables per login and day, in a single aggregation.

    Undated credits cannot be assigned to a period, so they produce a row of zeros.
    """
    combined = union_by_name(*credits)
    measure_cols = [name for name in combined.columns if name not in WORKER_DAY_KEY]
    dated_measures = {
        name: F.when(F.isnotnull("work_day"), F.col(name)) for name in measure_cols
    }
    return (
        combined.withColumns(dated_measures)
        .groupBy(*WORKER_DAY_KEY)
        .agg(*sum_columns(measure_cols))
    )


def compute_daily_rates(
    daily_activity: DataFrame,
    workers: DataFrame,
    schedule: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Filter ``worker_days`` rows to active workers and add their attributes, hours and rate.

    The worker's factor is reported but never applied. The worker table grows with the warehouse, so
    Spark decides whether to broadcast it; the hours lookup has at most seven rows.
    """
    calendar_cols = calendar_parts("work_day")
    return (
        daily_activity.join(get_active_workers(workers), "username")
        .withColumns({**calendar_cols, "total_moves": total_moves()})
        .join(F.broadcast(weekday_hours(schedule)), "iso_weekday", "left")
        .select(
            *WORKER_DAY_KEY,
            *WORKER_LABELS,
            *calendar_cols,
            *MEASURES_AND_TOTAL,
            "effective_hours",
            moves_per_hour().alias("moves_per_hour"),
            *keep,
        )
    )


def get_active_workers(workers: DataFrame) -> DataFrame:
    """Return active workers, keyed by upper-cased login. Only the current status is considered."""
    active = workers.filter(F.col("status") == ACTIVE)
    return active.select(login().alias("username"), *WORKER_LABELS)


def weekday_hours(schedule: DataFrame) -> DataFrame:
    """Return the effective hours per ISO weekday, using the latest schedule row for each."""
    hours = F.max_by(effective_hours("shift_hours", "effectiveness"), "schedule_id")
    weekdays = schedule.filter(F.col("iso_weekday").between(1, 7))
    return weekdays.groupBy("iso_weekday").agg(hours.alias("effective_hours"))


def drop_undated_rows(daily: DataFrame) -> DataFrame:
    return daily.filter(F.isnotnull("work_day"))


def compute_weekly_productivity(daily: DataFrame) -> DataFrame:
    """Compute Monday-to-Sunday worker totals. The rate is a ratio of sums, not a mean of rates."""
    weekly_totals = (
        drop_undated_rows(daily)
        .groupBy("username", week_start("work_day").alias("week_start"))
        .agg(
            F.count("*").alias("days"),
            *sum_columns(MEASURES_AND_TOTAL),
            sum_effective_hours(),
        )
    )
    return weekly_totals.select(
        "username",
        "week_start",
        F.extract(F.lit("YEAROFWEEK"), "week_start").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "days",
        *MEASURES_AND_TOTAL,
        "effective_hours",
        moves_per_hour().alias("moves_per_hour"),
    )
