"""Scan sessionization and hourly workload metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorstats.functions.clock import (
    MICROS_PER_SECOND,
    hour_start,
    iso_weekday,
    micros_between,
    time_slot,
)
from floorstats.functions.scans import is_box, is_complete, is_dest, login, move_day
from floorstats.operators.hot_keys import transform_per_key
from floorstats.operators.scans import stored_scans, get_valid_scans
from floorstats.rules import RULES, Rules


def work_sessions(scans: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize each login's scans, splitting on gaps longer than ``gap_minutes``."""

    def aggregate_sessions(sessionized: DataFrame) -> DataFrame:
        return sessionized.groupBy("login", "started_at").agg(
            F.max("moved_at").alias("ended_at"),
            F.count_if(is_box()).alias("box_scans"),
            F.count_if(is_dest()).alias("dest_scans"),
            F.count_distinct("lpn").alias("lpns"),
        )

    gap_seconds = 60 * gap_minutes
    return transform_per_key(
        scans.filter(is_complete()).withColumn("login", login()),
        ["login"],
        work=lambda df: aggregate_sessions(_sessionize_by_scan(df, gap_seconds)),
        hot_work=lambda df: aggregate_sessions(_sessionize_by_slot(df, gap_seconds)),
    ).withColumnRenamed("login", "username")


def _sessionize_by_scan(scans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add the session start time to each stored scan."""
    return _with_session_start(
        stored_scans(scans, by=["login"]), "moved_at", "moved_at", gap_seconds
    )


def _sessionize_by_slot(scans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add session start times without sorting all of a login's scans in one task.

    Each time slot is ``gap_seconds`` long, so it cannot contain a session-ending gap. Sessions can
    therefore be derived from each slot's first and last timestamps, and the number of slots is
    bounded by the date range.
    """
    slot = time_slot("moved_at", gap_seconds).alias("slot")
    slot_bounds = scans.groupBy("login", slot).agg(
        F.min("moved_at").alias("first_at"), F.max("moved_at").alias("last_at")
    )
    session_starts = _with_session_start(
        slot_bounds, "first_at", "last_at", gap_seconds
    )
    return (
        stored_scans(scans, by=["login"])
        .select("*", slot)
        .join(session_starts, ["login", "slot"])
    )


def _with_session_start(
    spans: DataFrame, start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Add the session's ``started_at`` to activity spans bounded by ``start_col`` and ``end_col``."""
    login_window = Window.partitionBy("login").orderBy(start_col)
    gap_micros = micros_between(F.lag(end_col).over(login_window), start_col)
    is_new_session = gap_micros.isNull() | (
        gap_micros > gap_seconds * MICROS_PER_SECOND
    )
    with_starts = spans.withColumn(
        "started_at", F.when(is_new_session, F.col(start_col))
    )
    return with_starts.withColumn("started_at", F.max("started_at").over(login_window))


def build_hourly_profile(scans: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Aggregate valid moves by kind, weekday and hour, including each group's peak date."""
    group_cols = ["kind", "iso_weekday", "hour_of_day"]
    moves = get_valid_scans(scans, rules).select(
        "kind",
        iso_weekday(move_day()).alias("iso_weekday"),
        F.hour("moved_at").alias("hour_of_day"),
        move_day().alias("work_day"),
        login().alias("username"),
    )
    # Grouping sets compute each group's per-date and per-login counts in a single pass.
    counts = moves.groupingSets(
        [[*group_cols, "work_day"], [*group_cols, "username"]], *moves.columns
    ).count()
    daily_count = F.when(F.isnotnull("work_day"), F.col("count"))
    profile = counts.groupBy(*group_cols).agg(
        F.sum(daily_count).alias("moves"),
        F.count("work_day").alias("days"),
        F.count("username").alias("logins"),
        F.max(daily_count).alias("peak_moves"),
        F.max_by("work_day", F.struct(daily_count, -F.unix_date("work_day"))).alias(
            "peak_day"
        ),
    )
    return profile.select(
        *group_cols,
        (F.col("hour_of_day") <= rules.last_shift_hour).alias("in_shift"),
        *profile.drop(*group_cols).columns,
        (F.col("moves") / F.sum("moves").over(Window.partitionBy("kind"))).alias(
            "share"
        ),
    )


def hourly_throughput(valid_scans: DataFrame) -> DataFrame:
    """Count moves and distinct logins per hour from valid, deduplicated scans."""
    return valid_scans.groupBy(hour_start("moved_at").alias("hour_start")).agg(
        F.count_if(is_box()).alias("box_moves"),
        F.count_if(is_dest()).alias("dest_moves"),
        F.count_distinct(login()).alias("logins"),
    )
