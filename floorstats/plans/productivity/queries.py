"""Queries for daily and weekly productivity metrics and their snapshot tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from floorstats.functions.days import DateRanges
from floorstats.jobs import corrections, refresh
from floorstats.operators import credits, productivity, schedule, snapshots
from floorstats.plans import defaults
from floorstats.plans.starting_points import (
    get_current_workers,
    build_daily_view,
    create_loaded_state,
    compute_scan_counts,
    build_view_from_counts,
)
from floorstats.sources.inputs import Inputs
from floorstats.sources.scratch import scratch_folder
from floorstats.sources.state import State


def daily_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active worker's daily scans, logged pallets and moves per effective hour.

    The result is also registered as the temporary view ``daily_productivity`` for SQL access.
    """
    daily = build_daily_view(Inputs(spark, data_dir))
    daily.createOrReplaceTempView("daily_productivity")
    return daily


def login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four activity measures per login and day, even for non-active or unknown logins."""
    inputs = Inputs(spark, data_dir)
    log = inputs["manual_log"]
    aliases = inputs["worker_aliases"]
    return productivity.compute_login_activity(inputs.scans(), log, aliases)


def log_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute credit for each manual log line after alias resolution and weighting."""
    inputs = Inputs(spark, data_dir)
    return credits.compute_log_credits(inputs["manual_log"], inputs["worker_aliases"])


def weekly_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each worker's weekly productivity."""
    table = State.scratch(spark).weekly_snapshot
    table.replace(
        productivity.compute_weekly_productivity(
            build_daily_view(Inputs(spark, data_dir))
        )
    )
    return table.read()


def export_daily_detail(
    spark: SparkSession,
    data_dir: str,
    username: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Export the daily breakdown as CSV partitioned by day and read the files back."""
    daily = build_daily_view(Inputs(spark, data_dir))
    return refresh.export_detail(
        daily, scratch_folder(spark, "downloads"), username, day
    ).read()


def refresh_after_schedule_change(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.SCHEDULE_START,
    today: date = defaults.LAST_SCAN_DAY,
) -> DataFrame:
    """Apply schedule edits, refresh a date range and report the effect on stored rates."""
    inputs = Inputs(spark, data_dir)
    state = create_loaded_state(inputs, date.max)
    corrections.change_schedule(state, inputs["schedule_edits"], start, None, today)
    return schedule.compute_schedule_effect(
        state.daily_snapshot.read(),
        state.weekly_snapshot.read(),
        inputs["shift_schedule"],
        state.schedule.read(),
        DateRanges.between(start, today),
    )


def snapshot_orphans(
    spark: SparkSession,
    data_dir: str,
    purge_cutoff: date = defaults.PURGE_CUTOFF,
    start: date = defaults.REFRESH_START,
    end: date | None = defaults.REFRESH_END,
    now: datetime = defaults.REFRESH_CLOCK,
) -> DataFrame:
    """Preview the stored rows that a refresh would delete after worker edits and a purge."""
    inputs = Inputs(spark, data_dir)
    counts = compute_scan_counts(inputs)
    workers = get_current_workers(inputs)
    retained = counts.filter(
        DateRanges.between(purge_cutoff, date.max).cover("work_day")
    )
    return snapshots.find_orphans(
        productivity.drop_undated_rows(
            build_view_from_counts(inputs, counts, inputs["workers"])
        ),
        build_view_from_counts(inputs, retained, workers),
        workers,
        refresh.clamped_range(start, end, now),
    )
