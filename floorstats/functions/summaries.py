"""Mergeable aggregates that are unaffected by batching, row order or duplicates.

A streaming query can therefore append partial aggregates per batch, to be merged on read.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def extreme_row_fields(
    agg_func: Callable[[Column], Column], *column_names: str
) -> list[Column]:
    """Return the given columns from the min or max row, comparing by those columns in order."""
    return [
        agg_func(F.struct(*column_names))[name].alias(name) for name in column_names
    ]


def latest_position() -> list[Column]:
    """Aggregate an LPN's latest position, preferring destination over box scans on time ties."""
    latest = extreme_row_fields(F.max, "moved_at", "kind", "scan_id", "loc", "username")
    return [*latest, F.min("first_seen_at").alias("first_seen_at")]


def earliest_receipt() -> list[Column]:
    return extreme_row_fields(F.min, "received_at", "scan_id", "receiver")


def sighting_aggregates() -> list[Column]:
    return [
        F.bool_or("seen_in_box").alias("seen_in_box"),
        F.bool_or("seen_in_dest").alias("seen_in_dest"),
        F.min("first_scan_at").alias("first_scan_at"),
        F.max("last_scan_at").alias("last_scan_at"),
    ]
