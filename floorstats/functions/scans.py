"""Column expressions for classifying scans and checking their eligibility for credit."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorstats.rules import BOX, DEST, RULES, Rules

# Deduplication key (exact match). The timestamp comes first because it sorts fastest.
SCAN_KEY = ("moved_at", "kind", "lpn", "from_loc", "to_loc", "username")
REQUIRED_SCAN_COLUMNS = ("lpn", "moved_at", "username")


def is_box() -> Column:
    return F.col("kind") == BOX


def is_dest() -> Column:
    return F.col("kind") == DEST


def is_complete() -> Column:
    """Check that the LPN, timestamp and username required to store a scan are non-null."""
    return F.isnotnull("lpn") & F.isnotnull("moved_at") & F.isnotnull("username")


def has_locations() -> Column:
    """Check that both locations are non-null. Only such scans can be duplicates."""
    return F.isnotnull("from_loc") & F.isnotnull("to_loc")


def is_valid_move(rules: Rules = RULES) -> Column:
    """Check that the location changed and the origin is not the unplaced location. Never null."""
    origin = F.col("from_loc")
    return (
        has_locations()
        & (origin != F.col("to_loc"))
        & (origin != rules.unplaced_location)
    )


def in_shift(rules: Rules = RULES, timestamp: Column | str = "moved_at") -> Column:
    """Check that the timestamp is in or before the last shift hour.

    There is no lower bound, so night work after midnight counts.
    """
    return F.hour(timestamp) <= rules.last_shift_hour


def move_day() -> Column:
    return F.col("moved_at").cast("date")


def login() -> Column:
    """Uppercase the username for matching, preserving whitespace and accents."""
    return F.upper("username")


def derived_columns(rules: Rules = RULES) -> dict[str, Column]:
    """Return the derived columns stored with each scan in the history table."""
    return {
        "work_day": move_day(),
        "in_shift": in_shift(rules),
        "is_valid": is_valid_move(rules),
    }
