"""Tracking of label movements through the warehouse.

A label's timeline is its box and destination scans, ordered by time, kind (box first) and scan id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import MICROS_PER_SECOND, bonus_period, micros_between
from floorstats.functions.columns import coalesce_zero
from floorstats.functions.scans import (
    in_shift,
    is_box,
    is_complete,
    is_valid_move,
    login,
    move_day,
)
from floorstats.operators.graphs import page_rank
from floorstats.operators.keyed import first_per_key
from floorstats.operators.order_statistics import compute_medians
from floorstats.operators.scans import stored_scans, get_valid_scans
from floorstats.operators.timeline import Timeline
from floorstats.rules import BOX, RULES, Rules
from floorstats.sources.scratch import materialize

_LABEL_TIMELINE = Timeline(("lpn",), "moved_at", ("kind", "scan_id"))


def find_location_mismatches(scans: DataFrame) -> DataFrame:
    """Return scans whose ``from_loc`` differs from the ``to_loc`` of the label's previous scan."""
    with_previous = _with_previous_scan(scans, "to_loc", "moved_at")
    return with_previous.filter(F.col("from_loc") != F.col("previous.to_loc")).select(
        "kind",
        "scan_id",
        "lpn",
        "moved_at",
        login().alias("username"),
        "from_loc",
        F.col("previous.to_loc").alias("expected_loc"),
        F.col("previous.moved_at").alias("previous_at"),
    )


def reversals(
    scans: DataFrame, within_minutes: int = 10, rules: Rules = RULES
) -> DataFrame:
    """Count valid in-shift moves that undo the same login's previous move, per login and period."""
    counted_scans = scans.filter(in_shift(rules) & is_valid_move(rules))
    with_previous = _with_previous_scan(
        counted_scans, "username", "from_loc", "to_loc", "moved_at"
    )
    gap_micros = micros_between("previous.moved_at", "moved_at")
    is_reversal = (
        (F.col("previous.from_loc") == F.col("to_loc"))
        & (F.col("previous.to_loc") == F.col("from_loc"))
        & (F.upper("previous.username") == login())
        & (gap_micros <= within_minutes * 60 * MICROS_PER_SECOND)
    )
    return (
        with_previous.groupBy(
            *bonus_period(move_day(), rules), login().alias("username")
        )
        .agg(F.count("*").alias("moves"), F.count_if(is_reversal).alias("reversals"))
        .withColumn("reversal_share", F.col("reversals") / F.col("moves"))
    )


def putaway_lead_times(scans: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute how long each received label waited for its first valid forklift move.

    Among a label's box scans and valid destination scans, the putaway is the first destination scan
    that directly follows a box scan, and that box scan is the handover.
    """
    handed_over_at = F.col("previous.moved_at").alias("handed_over_at")
    move = F.struct("moved_at", handed_over_at, "username", "to_loc")

    def find_receipt_and_putaway(
        label_scans: DataFrame, timeline: Timeline
    ) -> DataFrame:
        events = label_scans.select(
            "moved_at", "lpn", "kind", "scan_id", "username", "to_loc"
        )
        deduplicated = first_per_key(events, ["lpn", "moved_at", "kind"], ["scan_id"])
        by_label = timeline.with_previous(deduplicated, "kind", "moved_at").groupBy(
            "lpn"
        )
        return by_label.agg(
            F.min(F.when(is_box(), F.col("moved_at"))).alias("received_at"),
            F.min(F.when(~is_box() & (F.col("previous.kind") == BOX), move)).alias(
                "putaway"
            ),
        )

    relevant_scans = scans.filter(is_complete() & (is_box() | is_valid_move(rules)))
    labels = Timeline(("lpn",), "moved_at", ("kind",)).analyse(
        relevant_scans, find_receipt_and_putaway
    )
    wait_seconds = (
        micros_between("putaway.handed_over_at", "putaway.moved_at") / MICROS_PER_SECOND
    )
    return labels.filter(F.isnotnull("received_at")).select(
        "lpn",
        "received_at",
        "putaway.handed_over_at",
        F.col("putaway.moved_at").alias("putaway_at"),
        F.upper("putaway.username").alias("driver"),
        "putaway.to_loc",
        wait_seconds.alias("wait_seconds"),
    )


def compute_dwell_times(scans: DataFrame) -> DataFrame:
    """Compute dwell time statistics per location, and count the labels that are still there."""

    def find_arrivals(label_scans: DataFrame, timeline: Timeline) -> DataFrame:
        with_previous = timeline.with_previous(
            stored_scans(label_scans, "scan_id"), "to_loc"
        )
        location_changed = ~F.col("to_loc").eqNullSafe(F.col("previous.to_loc"))
        return timeline.with_next(with_previous.filter(location_changed), "moved_at")

    stays = _LABEL_TIMELINE.analyse(
        scans.filter(is_complete() & F.isnotnull("to_loc")), find_arrivals
    ).select(
        F.col("to_loc").alias("loc"),
        micros_between("moved_at", "next.moved_at").alias("micros"),
    )
    duration_counts = materialize(stays.groupBy("loc", "micros").count())

    seconds = F.col("micros") / MICROS_PER_SECOND
    count = F.col("count")
    ended_stays = F.sum(F.when(seconds.isNotNull(), count))
    location_stats = duration_counts.groupBy("loc").agg(
        coalesce_zero(ended_stays).alias("ended_stays"),
        coalesce_zero(F.sum(F.when(seconds.isNull(), count))).alias("open_stays"),
        (F.sum(seconds * count) / ended_stays).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
    )
    return location_stats.join(
        compute_medians(duration_counts.dropna(), "loc", "micros"), "loc", "left"
    ).select(
        "loc",
        "ended_stays",
        "open_stays",
        "mean_seconds",
        (F.col("median") / MICROS_PER_SECOND).alias("median_seconds"),
        "max_seconds",
    )


def rank_locations_by_traffic(
    scans: DataFrame, iterations: int = 20, damping: float = 0.85, rules: Rules = RULES
) -> DataFrame:
    """Compute the PageRank of locations, using the valid moves between them as weighted edges."""
    edges = get_valid_scans(scans, rules).groupBy("from_loc", "to_loc").count()
    ranked = page_rank(edges.toDF("source", "target", "weight"), iterations, damping)
    return ranked.withColumnsRenamed(
        {"node": "loc", "weight_in": "moves_in", "weight_out": "moves_out"}
    )


def _with_previous_scan(scans: DataFrame, *columns: str) -> DataFrame:
    """Return the stored scans, each with ``columns`` from the previous scan of the same label."""
    return _LABEL_TIMELINE.analyse(
        scans.filter(is_complete()),
        lambda df, timeline: timeline.with_previous(
            stored_scans(df, "scan_id"), *columns
        ),
    )
