"""Detect absences: scheduled days on which a worker has no recorded activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorstats.functions.clock import iso_weekday
from floorstats.functions.columns import ColumnOrName
from floorstats.operators.productivity import weekday_hours

# Weekday index (Monday = 0) of the Unix epoch, 1970-01-01, which was a Thursday.
_EPOCH_WEEKDAY = 3


class WeeklySchedule:
    """Date arithmetic over the weekdays with positive hours, avoiding a calendar table join."""

    def __init__(self, schedule: DataFrame):
        scheduled_weekdays = weekday_hours(schedule).filter(
            F.col("effective_hours") > 0
        )
        self._weekdays = {row.iso_weekday - 1 for row in scheduled_weekdays.collect()}

    def includes(self, day: ColumnOrName) -> Column:
        return iso_weekday(day).isin(
            [weekday + 1 for weekday in sorted(self._weekdays)]
        )

    def count_between(self, start: ColumnOrName, end: ColumnOrName) -> Column:
        """Count the scheduled days from ``start`` (inclusive) to ``end`` (exclusive)."""
        return self._count_before(end) - self._count_before(start)

    def next_after(self, day: ColumnOrName) -> Column:
        return self._nearest(day, 1)

    def last_before(self, day: ColumnOrName) -> Column:
        return self._nearest(day, -1)

    def _count_before(self, day: ColumnOrName) -> Column:
        weeks = F.floor((F.unix_date(day) + _EPOCH_WEEKDAY) / 7)
        counts_before_weekday = [
            sum(scheduled < weekday for scheduled in self._weekdays)
            for weekday in range(7)
        ]
        return (
            weeks * len(self._weekdays) + F.lit(counts_before_weekday)[F.weekday(day)]
        )

    def _nearest(self, day: ColumnOrName, direction: int) -> Column:
        candidate_offsets = [direction * distance for distance in range(1, 8)]
        offsets = [
            next(
                (
                    offset
                    for offset in candidate_offsets
                    if (weekday + offset) % 7 in self._weekdays
                ),
                0,
            )
            for weekday in range(7)
        ]
        return F.date_add(day, F.lit(offsets)[F.weekday(day)])


def find_absence_streaks(
    daily: DataFrame, schedule: DataFrame, min_days: int = 3
) -> DataFrame:
    """Return streaks of at least ``min_days`` missed scheduled days between two attended days."""
    weekly_schedule = WeeklySchedule(schedule)
    last_seen = F.lag("work_day").over(
        Window.partitionBy("username").orderBy("work_day")
    )
    attended_days = daily.filter(weekly_schedule.includes("work_day")).withColumn(
        "last_seen", last_seen
    )
    return attended_days.select(
        "username",
        weekly_schedule.next_after("last_seen").alias("first_missed"),
        weekly_schedule.last_before("work_day").alias("last_missed"),
        (weekly_schedule.count_between("last_seen", "work_day") - 1).alias(
            "days_missed"
        ),
        F.col("work_day").alias("back_on"),
    ).filter(F.col("days_missed") >= min_days)
