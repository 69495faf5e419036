"""Supervisor notes, at most one per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.operators.edits import (
    EDIT_ORDER,
    is_kind,
    add_reject_reason,
    get_saves_after_last_delete,
)


def validate_note_edits(edits: DataFrame) -> DataFrame:
    reasons = {
        "unknown_kind": ~is_kind("save", "delete"),
        "missing_day": F.isnull("work_day"),
        "missing_note": is_kind("save") & F.isnull("note"),
    }
    return add_reject_reason(edits, reasons)


def day_notes(edits: DataFrame) -> DataFrame:
    """Return each day's current note from valid edits. A save after a delete creates a new note."""
    edit_order = F.struct(*EDIT_ORDER)
    return (
        get_saves_after_last_delete(edits, "work_day")
        .groupBy("work_day")
        .agg(
            F.max_by("note", edit_order).alias("note"),
            F.max_by("author", edit_order).alias("author"),
            F.min("edited_at").alias("created_at"),
            F.max("edited_at").alias("updated_at"),
        )
    )
