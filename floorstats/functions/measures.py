"""Productivity measures: move counts, effective hours and moves per hour."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorstats.functions.columns import ColumnOrName, as_column, coalesce_zero

WORKER_DAY_KEY = ("username", "work_day")
MEASURES = ("box_moves", "dest_moves", "pallets_out", "pallets_in")
MEASURES_AND_TOTAL = (*MEASURES, "total_moves")


def total_moves() -> Column:
    """Return total moves, counting each scan and each logged pallet as one move."""
    return (
        F.col("box_moves")
        + F.col("dest_moves")
        + F.col("pallets_out")
        + F.col("pallets_in")
    )


def round_move_counts() -> dict[str, Column]:
    """Independently round each count that can be fractional due to partial pallets."""
    column_names = ("pallets_out", "pallets_in", "total_moves")
    return {name: F.round(name).cast("bigint") for name in column_names}


def effective_hours(shift_hours: ColumnOrName, effectiveness: ColumnOrName) -> Column:
    """Return productive shift hours, rounded to two decimals (e.g. 8.50 * 0.85 gives 7.23)."""
    return F.round(as_column(shift_hours) * as_column(effectiveness), 2).cast(
        "decimal(5,2)"
    )


def sum_effective_hours() -> Column:
    """Sum ``effective_hours``, treating unscheduled days as zero."""
    return (
        coalesce_zero(F.sum("effective_hours"))
        .cast("decimal(18,2)")
        .alias("effective_hours")
    )


def moves_per_hour(
    moves: ColumnOrName = "total_moves", hours: ColumnOrName = "effective_hours"
) -> Column:
    """Return moves per hour rounded HALF_UP to two decimals, or 0 unless hours are positive.

    The operand types give the quotient a scale of 17, enough to distinguish exact rounding ties
    from nearby values for up to 10^13 hours.
    """
    quotient = as_column(moves).cast("decimal(21,2)") / as_column(hours).cast(
        "decimal(18,2)"
    )
    return (
        F.when(as_column(hours) > 0, F.round(quotient, 2))
        .otherwise(0)
        .cast("decimal(18,2)")
    )
