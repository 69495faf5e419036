"""Change history for the worker master table, which only stores current values."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorstats.functions.clock import (
    BONUS_PERIOD_KEY,
    bonus_period,
    start_of_day,
    timestamp_ntz_literal,
)
from floorstats.functions.columns import coalesce_zero
from floorstats.functions.measures import total_moves
from floorstats.functions.scans import login
from floorstats.operators.edits import is_kind
from floorstats.operators.keyed import last_per_key
from floorstats.operators.productivity import drop_undated_rows
from floorstats.operators.timeline import Timeline
from floorstats.rules import ACTIVE, RULES, Rules
from floorstats.sources.inputs import union_by_name
from floorstats.sources.scratch import materialize

DELETED = "deleted"

_STATE_COLUMNS = ("status", "job_role", "equipment", "factor")
_STATE_TIMELINE = Timeline(("username",), "since", ("is_edit",))


def build_worker_states(workers: DataFrame, edits: DataFrame) -> DataFrame:
    """Union the initial master rows with the last valid edit per login and timestamp."""
    initial_states = workers.select(
        login().alias("username"),
        *_STATE_COLUMNS,
        timestamp_ntz_literal(datetime.min).alias("since"),
        F.lit(False).alias("is_edit"),
    )
    is_save = is_kind("save")
    edit_states = edits.select(
        login().alias("username"),
        F.when(is_save, F.col("status")).otherwise(DELETED).alias("status"),
        *(F.when(is_save, F.col(name)).alias(name) for name in _STATE_COLUMNS[1:]),
        F.col("edited_at").alias("since"),
        F.lit(True).alias("is_edit"),
        "edit_id",
    )
    deduplicated = last_per_key(edit_states, ["username", "since"], ["edit_id"])
    return initial_states.unionByName(deduplicated.drop("edit_id"))


def build_status_history(states: DataFrame) -> DataFrame:
    """Build a versioned SCD Type 2 history with no gaps or overlaps, dropping unchanged states."""

    def assign_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        has_changed = ~F.col("previous").eqNullSafe(F.struct(*_STATE_COLUMNS))
        changes = timeline.with_previous(df, *_STATE_COLUMNS).filter(has_changed)
        return timeline.with_next(timeline.with_position(changes, "version"), "since")

    return _STATE_TIMELINE.analyse(materialize(states), assign_versions).select(
        "username",
        F.col("version").cast("int"),
        *_STATE_COLUMNS,
        F.when(F.col("is_edit"), F.col("since")).alias("valid_from"),
        F.col("next.since").alias("valid_to"),
    )


def aggregate_moves_by_status(
    daily_activity: DataFrame, states: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Sum moves per bonus period using both the start-of-day status and the current status.

    ``daily_activity`` holds the ``worker_days`` of all logins. States are first reduced to one per
    day, so each login's window partition has at most two rows per calendar day.
    """
    is_midnight = F.col("since") == start_of_day("since")
    effective_date = F.date_add(
        F.col("since").cast("date"), F.when(is_midnight, 0).otherwise(1)
    )
    effective_statuses = states.groupBy(
        "username", effective_date.alias("work_day")
    ).agg(F.max_by("status", F.struct("since", "is_edit")).alias("status"))
    daily_moves = drop_undated_rows(daily_activity).select(
        "username", "work_day", total_moves().alias("moves")
    )

    running_window = Window.partitionBy("username").orderBy(
        "work_day", F.asc_nulls_first("moves")
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_status = F.last("status", ignorenulls=True)
    with_status = union_by_name(effective_statuses, daily_moves).withColumns(
        {
            "status_then": last_status.over(running_window),
            "current_status": last_status.over(full_window),
        }
    )
    moves_while_active = F.when(F.col("status_then") == ACTIVE, F.col("moves"))
    totals = (
        with_status.dropna(subset=["moves", "current_status"])
        .groupBy(*bonus_period("work_day", rules), "username", "current_status")
        .agg(
            F.sum("moves").alias("all_moves"),
            coalesce_zero(F.sum(moves_while_active)).alias("moves_then"),
        )
    )
    moves_now = F.when(F.col("current_status") == ACTIVE, F.col("all_moves")).otherwise(
        0
    )
    return totals.select(
        *BONUS_PERIOD_KEY,
        "username",
        "current_status",
        "all_moves",
        "moves_then",
        moves_now.alias("moves_now"),
        (moves_now - F.col("moves_then")).alias("difference"),
    )
