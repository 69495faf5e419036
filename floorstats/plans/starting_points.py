"""Base DataFrames and state setup shared by several queries."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame

from floorstats.functions.columns import sum_columns
from floorstats.functions.measures import WORKER_DAY_KEY
from floorstats.jobs.history import append_scans
from floorstats.jobs.initial_load import initial_load
from floorstats.operators import worker_history
from floorstats.operators.credits import compute_pallet_credits, compute_scan_credits
from floorstats.operators.edits import filter_accepted
from floorstats.operators.productivity import (
    daily_productivity,
    compute_daily_rates,
    worker_days,
)
from floorstats.operators.roster import apply_valid_worker_edits, validate_worker_edits
from floorstats.operators.scans import get_counted_scans
from floorstats.sources.inbox import Inbox
from floorstats.sources.inputs import Inputs
from floorstats.sources.scratch import materialize, scratch_folder
from floorstats.sources.state import State


def get_productivity_inputs(inputs: Inputs) -> dict[str, DataFrame]:
    """Return the productivity input tables, keyed by operator parameter name."""
    return {
        "scans": inputs.scans(),
        "log": inputs["manual_log"],
        "workers": inputs["workers"],
        "aliases": inputs["worker_aliases"],
        "schedule": inputs["shift_schedule"],
    }


def build_daily_view(inputs: Inputs, **overrides: DataFrame) -> DataFrame:
    """Compute daily productivity from the input tables, with optional per-table overrides."""
    return daily_productivity(**{**get_productivity_inputs(inputs), **overrides})


def compute_scan_counts(inputs: Inputs, **dimensions: Column) -> DataFrame:
    """Aggregate counted scans by login, day and ``dimensions``, and materialize them for reuse."""
    dimension_columns = (column.alias(name) for name, column in dimensions.items())
    grouped = compute_scan_credits(
        get_counted_scans(inputs.scans()), *dimension_columns
    ).groupBy(*WORKER_DAY_KEY, *dimensions)
    return materialize(grouped.agg(*sum_columns(["box_moves", "dest_moves"])))


def build_view_from_counts(
    inputs: Inputs, scan_counts: DataFrame, workers: DataFrame
) -> DataFrame:
    """Compute daily productivity for ``workers`` from ``compute_scan_counts`` and the manual log."""
    pallet_credits = compute_pallet_credits(
        inputs["manual_log"], inputs["worker_aliases"]
    )
    return compute_daily_rates(
        worker_days(scan_counts, pallet_credits), workers, inputs["shift_schedule"]
    )


def get_current_workers(inputs: Inputs) -> DataFrame:
    """Return the worker master with all valid upserts and deletes applied."""
    return apply_valid_worker_edits(
        inputs["workers"], inputs["worker_edits"], inputs["worker_aliases"]
    )


def get_worker_states(inputs: Inputs) -> DataFrame:
    """Return every version of each worker, derived from the worker master and its valid edits."""
    valid_edits = filter_accepted(
        validate_worker_edits(inputs["worker_edits"], inputs["worker_aliases"])
    )
    return worker_history.build_worker_states(inputs["workers"], valid_edits)


def create_state_with_history(inputs: Inputs) -> State:
    """Create a scratch state with both scan tables loaded into the scan history."""
    state = State.scratch(inputs.spark)
    append_scans(state, inputs.scans())
    return state


def create_state_with_workers(inputs: Inputs) -> State:
    """Create a scratch state containing the worker master."""
    state = State.scratch(inputs.spark)
    state.workers.replace(inputs["workers"])
    return state


def create_loaded_state(inputs: Inputs, end_date: date) -> State:
    """Create a scratch state and run the initial load, with snapshots through ``end_date``."""
    state = State.scratch(inputs.spark)
    initial_load(state, inputs, end_date)
    return state


def exports_per_batch(inputs: Inputs, batches: int) -> int:
    return max(math.ceil(inputs["export_files"].count() / batches), 1)


def create_populated_inbox(inputs: Inputs) -> Inbox:
    """Create a scratch inbox and write the pending exports to it as files."""
    inbox = Inbox(inputs.spark, scratch_folder(inputs.spark, "inbox"))
    inbox.hand_in(inputs["export_files"])
    return inbox
