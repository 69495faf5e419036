"""Deduplicate and filter uploaded scans.

Uploads overlap, so a scan may arrive many times. These operators process both scan types together,
distinguished by ``kind``, and pre-aggregate heavily duplicated scans before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.scans import (
    REQUIRED_SCAN_COLUMNS,
    SCAN_KEY,
    has_locations,
    in_shift,
    is_complete,
    is_valid_move,
)
from floorstats.operators.keyed import (
    first_per_key,
    first_per_key_in_place,
    first_per_key_in_ranges,
)
from floorstats.rules import RULES, Rules
from floorstats.sources.inputs import union_by_name

# Table rows are identified by scan_id; CSV rows are identified by load_id and line_no.
ROW_IDENTITY = ("scan_id", "load_id", "line_no")


def missing_field_reasons() -> dict[str, Column]:
    """Return a null check for each required column, keyed by rejection reason."""
    return {f"missing_{name}": F.isnull(name) for name in REQUIRED_SCAN_COLUMNS}


def lone_row(row_id: Column) -> Column:
    """Build an extra deduplication key that keeps rows missing either location distinct."""
    return F.when(~has_locations(), row_id).alias("lone_row")


def stored_scans(scans: DataFrame, *columns: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each complete scan's key and ``columns`` from its earliest loaded record.

    The result matches what the scan history would store. ``by`` lists columns derived from the
    key; input already partitioned by them needs no additional shuffle.
    """
    complete_scans = scans.filter(is_complete())
    key_cols = (*by, *SCAN_KEY)
    missing_location_key = lone_row(F.col("scan_id"))
    if not columns:
        return (
            complete_scans.select(*key_cols, missing_location_key)
            .distinct()
            .drop("lone_row")
        )
    order_cols = ("loaded_at", "scan_id")
    projected = complete_scans.select(
        *dict.fromkeys((*key_cols, *order_cols, *columns)), missing_location_key
    )
    return first_per_key(projected, (*key_cols, "lone_row"), order_cols).select(
        *key_cols, *columns
    )


def find_new_scans(
    batch: DataFrame, stored: DataFrame, in_place: bool = False
) -> DataFrame:
    """Return the earliest record of each complete scan in ``batch`` that is not in ``stored``.

    Rows missing either location must also match on row identity, so replaying a batch is
    idempotent, but the same line in another upload counts as new. The result is range-partitioned
    by time unless ``in_place`` is set, which leaves non-duplicated scans in their partitions.
    """
    stored_keys = stored.select(*SCAN_KEY, *ROW_IDENTITY, F.lit(False).alias("is_new"))
    combined = union_by_name(batch.withColumn("is_new", F.lit(True)), stored_keys)
    dedup_fn = first_per_key_in_place if in_place else first_per_key_in_ranges
    deduplicated = dedup_fn(
        combined.select("*", lone_row(F.array(*ROW_IDENTITY))),
        key=(*SCAN_KEY, "lone_row"),
        order=("is_new", "loaded_at", *ROW_IDENTITY),
    )
    return deduplicated.filter("is_new").drop("is_new", "lone_row")


def get_valid_scans(scans: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return distinct valid moves with their earliest ``loaded_at``, regardless of shift hours."""
    valid_scans = scans.filter(is_complete() & is_valid_move(rules))
    return valid_scans.groupBy(*SCAN_KEY).agg(F.min("loaded_at").alias("loaded_at"))


def get_counted_scans(scans: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the valid scans made during the shift, each of which counts as one move."""
    return get_valid_scans(scans.filter(in_shift(rules)), rules)
