"""Queries that run each streaming job over the input tables in micro-batches until caught up."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorstats.functions.clock import local_today
from floorstats.functions.days import DateRanges
from floorstats.functions.measures import MEASURES_AND_TOTAL, WORKER_DAY_KEY
from floorstats.jobs.initial_load import store_roster
from floorstats.jobs.refresh import refresh_days
from floorstats.operators.audits import build_service_report
from floorstats.operators.credits import compute_scan_credits
from floorstats.operators.productivity import worker_days
from floorstats.operators.roster import format_master_report
from floorstats.operators.scans import get_counted_scans
from floorstats.plans import defaults
from floorstats.plans.starting_points import (
    exports_per_batch,
    create_populated_inbox,
    create_loaded_state,
    create_state_with_history,
    create_state_with_workers,
)
from floorstats.sources.inputs import Inputs
from floorstats.sources.scratch import materialize
from floorstats.sources.state import State
from floorstats.streaming import ingest, labels, productivity, roster
from floorstats.streaming.runner import replay, replay_scans

BATCHES = 3


def watch_uploads(
    spark: SparkSession,
    data_dir: str,
    today: date = defaults.UPLOAD_DAY,
    purge_cutoff: date | None = defaults.PURGE_CUTOFF,
    batches: int = BATCHES,
) -> DataFrame:
    """Run the automated upload service and report daily stored, expired and logged counts."""
    inputs = Inputs(spark, data_dir)
    state = create_loaded_state(inputs, today)
    inbox = create_populated_inbox(inputs)
    read_log = state.manual_log.read
    batch_size = exports_per_batch(inputs, batches)
    ingest.watch_uploads(
        state, inbox, read_log, today, purge_cutoff, batch_size
    ).catch_up()
    return build_service_report(
        state.daily_snapshot.read(),
        state.scan_history.read(),
        state.refused_lines.read(),
        state.sightings.read(),
        state.load_log.read(),
    )


def stream_ingest_exports(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Ingest exports from an inbox and return the new scans appended to the scan history."""
    inputs = Inputs(spark, data_dir)
    state = create_state_with_history(inputs)
    inbox = create_populated_inbox(inputs)
    ingest.ingest_exports(state, inbox, exports_per_batch(inputs, batches)).catch_up()
    new_scans = state.scan_history.read().filter(F.isnotnull("line_no"))
    scan_columns = ("kind", "lpn", "from_loc", "to_loc", "username", "moved_at")
    return new_scans.select(*scan_columns, "work_day", "in_shift", "is_valid")


def stream_refresh_productivity(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.STREAM_CLOCK,
    batches: int = BATCHES,
) -> DataFrame:
    """Refresh the daily and weekly snapshots as scans arrive, correcting past days."""
    inputs = Inputs(spark, data_dir)
    state = State.scratch(spark)
    log = inputs["manual_log"]
    store_roster(state, inputs)
    refresh_days(state, log, DateRanges.between(date.min, local_today(now)), now)
    scans = replay_scans(inputs, batches)
    productivity.refresh_productivity(state, scans, log, clock=lambda: now).catch_up()
    metric_columns = (*MEASURES_AND_TOTAL, "effective_hours", "moves_per_hour")
    return state.daily_snapshot.read().select(*WORKER_DAY_KEY, *metric_columns)


def stream_log_recalculation(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Recalculate a worker's daily totals whenever a new manual log entry credits them."""
    inputs = Inputs(spark, data_dir)
    state = State.scratch(spark)
    store_roster(state, inputs)
    scan_totals = materialize(
        worker_days(compute_scan_credits(get_counted_scans(inputs.scans())))
    )
    log = replay(inputs, "manual_log", batches)
    productivity.recalculate_logged_days(state, log, scan_totals).catch_up()
    return state.credited_days.read()


def stream_hourly_throughput(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Maintain hourly counts of valid moves and distinct logins."""
    state = State.scratch(spark)
    scans = replay_scans(Inputs(spark, data_dir), batches)
    productivity.count_hourly_throughput(state, scans).catch_up()
    return state.hourly_throughput.read()


def stream_detect_pending(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Register unknown logins at their first scan, and track where and when they are seen."""
    inputs = Inputs(spark, data_dir)
    state = create_state_with_workers(inputs)
    roster.detect_pending(state, replay_scans(inputs, batches)).catch_up()
    return state.sightings.read()


def stream_worker_master(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Merge upserts and deletes into the worker master, handling late and duplicate edits."""
    inputs = Inputs(spark, data_dir)
    state = create_state_with_workers(inputs)
    state.aliases.replace(inputs["worker_aliases"])
    edits = replay(inputs, "worker_edits", batches)
    roster.merge_worker_edits(state, edits).catch_up()
    return format_master_report(state.workers.read(), "last_edit_id")


def stream_lpn_positions(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Track the latest location of each label, handling out-of-order scans."""
    state = State.scratch(spark)
    scans = replay_scans(Inputs(spark, data_dir), batches)
    labels.track_positions(state, scans).catch_up()
    return state.label_positions.read().drop("scan_id")


def stream_overdue_putaways(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.PUTAWAY_CHECK,
    batches: int = BATCHES,
) -> DataFrame:
    """Match the two scan streams and return labels not moved within a day of being received."""
    state = State.scratch(spark)
    scans = replay_scans(Inputs(spark, data_dir), batches)
    labels.watch_putaways(state, scans).catch_up()
    return labels.overdue_putaways(state, now)
