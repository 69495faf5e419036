"""Apply edits to weekday shift hours and report their effect on stored rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import week_start
from floorstats.functions.days import DateRanges
from floorstats.functions.measures import WORKER_DAY_KEY, moves_per_hour
from floorstats.operators.edits import is_kind, get_latest_edits, add_reject_reason
from floorstats.operators.productivity import weekday_hours
from floorstats.sources import schemas
from floorstats.sources.inputs import union_by_name

_DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def _effectiveness() -> Column:
    default = F.lit(schemas.DEFAULTS["shift_schedule"]["effectiveness"]).cast(
        "decimal(4,2)"
    )
    return F.coalesce("effectiveness", default)


def validate_schedule_edits(edits: DataFrame) -> DataFrame:
    effective_hours = F.round(F.col("shift_hours") * _effectiveness(), 2).try_cast(
        "decimal(5,2)"
    )
    reasons = {
        "bad_weekday": F.isnull("iso_weekday") | ~F.col("iso_weekday").between(1, 7),
        "unknown_kind": ~is_kind("save", "delete"),
        "missing_hours": is_kind("save") & F.isnull("shift_hours"),
        "too_many_hours": is_kind("save") & effective_hours.isNull(),
    }
    return add_reject_reason(edits, reasons)


def merge_schedule_edits(schedule: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge valid edits into the schedule. Saved rows get IDs above those of unedited rows."""
    latest_edits = get_latest_edits(edits, "iso_weekday")
    unedited = schedule.join(latest_edits, "iso_weekday", "left_anti")
    max_id = unedited.agg(F.coalesce(F.max("schedule_id"), F.lit(0))).scalar()
    upserts = latest_edits.filter(is_kind("save")).select(
        (max_id + F.col("iso_weekday")).alias("schedule_id"),
        "iso_weekday",
        F.element_at(F.lit(_DAY_NAMES), F.col("iso_weekday")).alias("day_name"),
        "shift_hours",
        _effectiveness().alias("effectiveness"),
    )
    return union_by_name(upserts, unedited)


def compute_schedule_effect(
    daily: DataFrame,
    weekly: DataFrame,
    old_schedule: DataFrame,
    new_schedule: DataFrame,
    refreshed_ranges: DateRanges,
) -> DataFrame:
    """Return old, new and stored rates for worker days whose hours differ between schedules."""
    daily_rates = daily.select(
        *WORKER_DAY_KEY, "iso_weekday", "total_moves", "moves_per_hour"
    )
    for hours_col, schedule in (
        ("old_hours", old_schedule),
        ("new_hours", new_schedule),
    ):
        hours = weekday_hours(schedule).withColumnRenamed("effective_hours", hours_col)
        daily_rates = daily_rates.join(F.broadcast(hours), "iso_weekday", "left")
    weekly_rates = weekly.select(
        "username", "week_start", F.col("moves_per_hour").alias("week_rate")
    )
    return (
        daily_rates.filter(~F.col("old_hours").eqNullSafe(F.col("new_hours")))
        .withColumn("week_start", week_start("work_day"))
        .join(weekly_rates, ["username", "week_start"], "left")
        .select(
            *WORKER_DAY_KEY,
            "total_moves",
            "old_hours",
            moves_per_hour(hours="old_hours").alias("old_rate"),
            "new_hours",
            moves_per_hour(hours="new_hours").alias("new_rate"),
            refreshed_ranges.cover("work_day").alias("refreshed"),
            F.col("moves_per_hour").alias("stored_rate"),
            "week_rate",
        )
    )
