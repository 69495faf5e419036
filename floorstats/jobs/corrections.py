"""Jobs that restate stored productivity after changes to the manual log or shift schedule."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from floorstats.functions.clock import clamp_end
from floorstats.functions.days import DateRanges
from floorstats.jobs.forms import ingest_edits
from floorstats.jobs.refresh import restate_days
from floorstats.operators import schedule, snapshots
from floorstats.operators.credits import diff_log_lines
from floorstats.rules import RULES, Rules
from floorstats.sources.state import State

_UNCREDITED_DAYS = "uncredited_days"


def sync_log(
    spark: SparkSession,
    state_folder: str,
    log: DataFrame,
    today: date,
    rules: Rules = RULES,
) -> DataFrame:
    """Sync a full snapshot of the manual log and return the restated worker days.

    Log lines have no primary key, so the versions are compared as multisets. Changed days are
    marked as pending in the same commit that replaces the log. They stay pending until restated,
    so a later run can recover from an interruption or process future days once they are due.
    """
    state = State(spark, state_folder)
    log_table = state.manual_log
    snapshot = state.daily_snapshot
    pending_days = DateRanges.parse(log_table.properties().get(_UNCREDITED_DAYS, ""))
    changed_days = log_table.days_in(diff_log_lines(log_table.read(), log))
    if changed_days:
        pending_days |= changed_days
        log_table.replace_days(
            log.filter(log_table.on(changed_days)),
            changed_days,
            {_UNCREDITED_DAYS: str(pending_days)},
        )
    due_days = pending_days.clip(end=today)
    before_df = snapshot.read_days(due_days)
    restate_days(
        state, log_table.read_days(due_days), due_days, datetime.now(UTC), rules
    )
    log_table.set_properties({_UNCREDITED_DAYS: str(pending_days.after(today))})
    return snapshots.diff_snapshot_pallets(before_df, snapshot.read_days(due_days))


def apply_schedule_edits(state: State, edits: DataFrame) -> None:
    """Replace each edited weekday's schedule rows with its latest valid edit."""
    tables = state.edits("schedule_edits")
    new_edits = ingest_edits(tables, schedule.validate_schedule_edits(edits))
    if not new_edits.isEmpty():
        all_edits = tables.journal.read().unionByName(new_edits)
        state.schedule.replace(
            schedule.merge_schedule_edits(state.schedule.read(), all_edits)
        )
        tables.journal.append(new_edits)


def change_schedule(
    state: State,
    edits: DataFrame,
    start: date,
    end: date | None,
    today: date,
    rules: Rules = RULES,
) -> None:
    """Apply schedule edits and restate only the given date range using the new hours."""
    apply_schedule_edits(state, edits)
    days = DateRanges.between(start, clamp_end(end, today))
    restate_days(
        state, state.manual_log.read_days(days), days, datetime.now(UTC), rules
    )
