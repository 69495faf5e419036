"""Per-LPN scan aggregates whose merges are order-independent and idempotent.

This lets a stream handle late and replayed scans without a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.scans import (
    is_box,
    is_complete,
    is_dest,
    is_valid_move,
    login,
    move_day,
)
from floorstats.functions.summaries import earliest_receipt, latest_position
from floorstats.rules import RULES, Rules


def positions(scans: DataFrame) -> DataFrame:
    """Return the latest location and first-seen timestamp for each LPN."""
    located_scans = scans.filter(is_complete() & F.isnotnull("to_loc")).withColumns(
        {
            "loc": F.col("to_loc"),
            "username": login(),
            "first_seen_at": F.col("moved_at"),
        }
    )
    return located_scans.groupBy("lpn").agg(*latest_position())


def receipts(scans: DataFrame) -> DataFrame:
    """Return the earliest box scan for each LPN."""
    box_scans = scans.filter(is_complete() & is_box()).select(
        "lpn",
        F.col("moved_at").alias("received_at"),
        "scan_id",
        login().alias("receiver"),
    )
    return box_scans.groupBy("lpn").agg(*earliest_receipt())


def get_daily_move_bounds(scans: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the first and last valid destination scan times per LPN and day."""
    return (
        scans.filter(is_complete() & is_dest() & is_valid_move(rules))
        .groupBy("lpn", move_day().alias("work_day"))
        .agg(F.min("moved_at").alias("first_at"), F.max("moved_at").alias("last_at"))
    )


def find_overdue_receipts(
    receipts_df: DataFrame, move_bounds: DataFrame, allowed_days: int
) -> DataFrame:
    """Return receipts with no move within ``allowed_days``, adding their ``due_at`` deadline.

    An interval of whole days includes the start or end of every date it overlaps, so checking each
    date's first and last move is enough to determine whether any move was on time.
    """
    start = F.col("received_at")
    with_deadline = receipts_df.withColumn(
        "due_at", start + F.make_dt_interval(F.lit(allowed_days))
    )
    first_on_time, last_on_time = (
        F.col(name).between(start, F.col("due_at")) for name in ("first_at", "last_at")
    )
    join_condition = (F.col("lpn") == F.col("moved_lpn")) & (
        first_on_time | last_on_time
    )
    return with_deadline.join(
        move_bounds.withColumnRenamed("lpn", "moved_lpn"), join_condition, "left_anti"
    )


def diff_alerts(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return new and changed alerts, plus a tombstone with null fields for each resolved alert."""
    alert = F.struct("received_at", "due_at", "receiver")
    previous = stored.filter(F.isnotnull("due_at")).select("lpn", alert.alias("old"))
    joined = previous.join(current.select("lpn", alert.alias("new")), "lpn", "full")
    return joined.filter("NOT old <=> new").select("lpn", "new.*")
