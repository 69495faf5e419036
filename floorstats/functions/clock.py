"""Date and timestamp arithmetic.

Scan times are in warehouse local time (``timestamp_ntz``). Several Spark functions, such as
``date_trunc`` and ``timestampdiff``, implicitly convert these values to the session time zone and
return incorrect results near DST transitions. This module is independent of the session time zone.
"""

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorstats.functions.columns import ColumnOrName, as_column
from floorstats.rules import RULES, Rules

BONUS_PERIOD_KEY = ("bonus_year", "bonus_month")
MICROS_PER_SECOND = 1_000_000


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC).replace(tzinfo=None)
    )


def audit_timestamp(now: datetime | None = None) -> Column:
    """Return a UTC ``timestamp_ntz`` literal for audit columns, defaulting to the current time."""
    return timestamp_ntz_literal(to_naive_utc(now or datetime.now(UTC)))


def local_today(now: datetime, rules: Rules = RULES) -> date:
    """Return the date of ``now`` in the warehouse time zone."""
    return (
        to_naive_utc(now)
        .replace(tzinfo=UTC)
        .astimezone(ZoneInfo(rules.time_zone))
        .date()
    )


def clamp_end(end: date | None, today: date) -> date:
    """Cap an end date at ``today``. A missing end date defaults to ``today``."""
    return today if end is None else min(end, today)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def week_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def calendar_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the calendar attributes of a date.

    Do not group by ``(cal_year, iso_week)``: the calendar year can differ from the ISO year.
    """
    return {
        "iso_weekday": iso_weekday(day),
        "iso_week": F.weekofyear(day),
        "cal_month": F.month(day),
        "cal_year": F.year(day),
    }


def period_start(day: ColumnOrName, rules: Rules = RULES) -> Column:
    """Return the first day of the bonus period containing ``day``."""
    offset = rules.period_start_day - 1
    return F.date_add(month_start(F.date_sub(day, offset)), offset)


def bonus_period(day: ColumnOrName, rules: Rules = RULES) -> list[Column]:
    """Return ``bonus_year`` and ``bonus_month``, based on the start of the day's bonus period."""
    shifted = F.date_sub(day, rules.period_start_day - 1)
    return [F.year(shifted).alias("bonus_year"), F.month(shifted).alias("bonus_month")]


def start_of_day(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to midnight, as ``timestamp_ntz``."""
    return as_column(day).cast("date").cast("timestamp_ntz")


def hour_start(timestamp: ColumnOrName) -> Column:
    return start_of_day(timestamp) + F.make_dt_interval(F.lit(0), F.hour(timestamp))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def time_slot(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the timestamp's sequential time bucket index. Buckets are aligned to midnight."""
    elapsed = (as_column(timestamp) - timestamp_ntz_literal(datetime.min)).cast(
        "bigint"
    )
    return F.floor(elapsed / bucket_seconds)
