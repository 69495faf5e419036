"""Initial load of the stored tables from a full dump of the input tables."""

from datetime import UTC, date, datetime

from floorstats.functions.days import DateRanges
from floorstats.jobs.history import load_scans
from floorstats.jobs.refresh import refresh_days
from floorstats.jobs.roster import track_logins
from floorstats.rules import RULES, Rules
from floorstats.sources.extracts import apply_defaults
from floorstats.sources.inputs import Inputs
from floorstats.sources.state import State


def store_roster(state: State, inputs: Inputs, now: datetime | None = None) -> None:
    """Insert new workers, aliases and schedule rows, leaving existing rows unchanged."""
    now = now or datetime.now(UTC)
    state.workers.insert_missing(apply_defaults(inputs["workers"], "workers", now))
    state.aliases.insert_missing(
        apply_defaults(inputs["worker_aliases"], "worker_aliases", now)
    )
    store_schedule(state, inputs)


def store_schedule(state: State, inputs: Inputs) -> None:
    """Insert new schedule rows, skipping weekdays that have been edited."""
    applied_edits = state.edits("schedule_edits").journal.read()
    state.schedule.insert_missing(
        inputs["shift_schedule"].join(applied_edits, "iso_weekday", "left_anti")
    )


def initial_load(
    state: State, inputs: Inputs, through: date, rules: Rules = RULES
) -> None:
    """Load the roster, manual log and scan history, then compute snapshots up to ``through``."""
    now = datetime.now(UTC)
    store_roster(state, inputs, now)
    state.manual_log.replace(inputs.exact_log())
    load_scans(state, inputs.scans(), rules)
    track_logins(state, state.scan_history.read(), now)
    refresh_days(
        state, inputs.exact_log(), DateRanges.between(date.min, through), now, rules
    )
