"""Shared helpers for validating and ordering form submissions.

Edits may be delivered twice or late. They are applied in event-time order, never in arrival order.
A *validated* edit has a ``reject_reason`` column, which is null if the edit is accepted.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.columns import first_match
from floorstats.operators.keyed import last_per_key
from floorstats.operators.lookups import join_lookup

EDIT_ORDER = ("edited_at", "edit_id")


def is_kind(*kinds: str) -> Column:
    """Return whether ``edit_kind`` exactly matches one of ``kinds``. Never null."""
    return F.isnotnull("edit_kind") & F.col("edit_kind").isin(*kinds)


def add_reject_reason(edits: DataFrame, reasons: Mapping[str, Column]) -> DataFrame:
    """Set ``reject_reason`` to the first matching reason, preserving any existing value."""
    reason = first_match(reasons)
    if "reject_reason" in edits.columns:
        reason = F.coalesce("reject_reason", reason)
    return edits.withColumn("reject_reason", reason)


def filter_accepted(validated_edits: DataFrame) -> DataFrame:
    return validated_edits.filter(F.isnull("reject_reason")).drop("reject_reason")


def refused(validated_edits: DataFrame) -> DataFrame:
    return validated_edits.filter(F.isnotnull("reject_reason"))


def get_latest_edits(edits: DataFrame, *key_cols: str) -> DataFrame:
    """Return the latest edit for each key."""
    return last_per_key(edits, key_cols, EDIT_ORDER)


def get_saves_after_last_delete(edits: DataFrame, key_col: str) -> DataFrame:
    """Return saves with no later delete for their key; ``is_anew`` flags an earlier delete."""
    edit_order = F.struct(*EDIT_ORDER)
    last_deletes = (
        edits.filter(is_kind("delete"))
        .groupBy(key_col)
        .agg(F.max(edit_order).alias("deleted"))
    )
    saves = join_lookup(edits.filter(is_kind("save")), last_deletes, [key_col])
    effective_saves = saves.filter(
        F.isnull("deleted") | (edit_order > F.col("deleted"))
    )
    return effective_saves.withColumn("is_anew", F.isnotnull("deleted")).drop("deleted")


def invalid_period_reasons() -> dict[str, Column]:
    """Return the reject reasons for an edit with a missing or invalid bonus period."""
    month = F.col("bonus_month")
    return {
        "missing_year": F.isnull("bonus_year"),
        "bad_month": month.isNull() | ~month.between(1, 12),
    }
