"""Trends, notes and reports for warehouse managers."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from floorstats.functions.days import DateRanges
from floorstats.jobs.forms import apply_note_edits
from floorstats.operators import reports, trends
from floorstats.operators.attendance import find_absence_streaks
from floorstats.operators.edits import filter_accepted
from floorstats.operators.notes import day_notes, validate_note_edits
from floorstats.operators.productivity import (
    drop_undated_rows,
    compute_weekly_productivity,
)
from floorstats.operators.snapshots import with_computed_at
from floorstats.plans import defaults
from floorstats.plans.starting_points import build_daily_view
from floorstats.sources.inputs import Inputs
from floorstats.sources.state import State


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall daily moves per effective hour, with log volume and supervisor notes."""
    inputs = Inputs(spark, data_dir)
    notes = day_notes(filter_accepted(validate_note_edits(inputs["note_edits"])))
    return trends.compute_daily_trend(
        build_daily_view(inputs), inputs["manual_log"], notes
    )


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall weekly moves per effective hour, totals by work type and rate changes."""
    return trends.compute_weekly_trend(
        compute_weekly_productivity(build_daily_view(Inputs(spark, data_dir)))
    )


def daily_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound and outbound log lines per day, including uncredited lines."""
    return trends.daily_log_lines(Inputs(spark, data_dir)["manual_log"])


def maintain_day_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply note inserts, updates and deletes, and return the current note for each day."""
    state = State.scratch(spark)
    apply_note_edits(state, Inputs(spark, data_dir)["note_edits"])
    return state.day_notes.read()


def flow_productivity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily productivity and log volume per bonus period."""
    return trends.compute_flow_correlation(daily_trend(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose rate is an outlier for their weekday, flagging those with a note."""
    return trends.find_outlier_days(daily_trend(spark, data_dir))


def worker_range_report(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.REPORT_START,
    end: date = defaults.REPORT_END,
) -> DataFrame:
    """Report each worker's totals, rate and best day for a date range of the daily snapshot."""
    snapshot = State.scratch(spark).daily_snapshot
    snapshot.replace(
        with_computed_at(
            drop_undated_rows(build_daily_view(Inputs(spark, data_dir))),
            datetime.now(UTC),
        )
    )
    return reports.compute_worker_totals(
        snapshot.read_days(DateRanges.between(start, end))
    )


def productivity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up productivity by month, role and equipment, with subtotals and a grand total."""
    return reports.roll_up_productivity(build_daily_view(Inputs(spark, data_dir)))


def rolling_worker_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each worker's rolling 28-day rate with the overall rate for their role."""
    return reports.compute_rolling_rates(build_daily_view(Inputs(spark, data_dir)))


def worker_absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more scheduled days where an active worker has no recorded work."""
    inputs = Inputs(spark, data_dir)
    return find_absence_streaks(build_daily_view(inputs), inputs["shift_schedule"])
