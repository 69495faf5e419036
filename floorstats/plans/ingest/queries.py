"""Ingestion of scanner exports and scan tables into the scan history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorstats.functions.clock import timestamp_ntz_literal
from floorstats.jobs import history, upload
from floorstats.operators.audits import summarize_purge
from floorstats.operators.snapshots import compute_upload_effect
from floorstats.plans import defaults
from floorstats.plans.starting_points import (
    create_populated_inbox,
    create_loaded_state,
    create_state_with_history,
)
from floorstats.rules import BOX, DEST
from floorstats.sources.inbox import Inbox, parse_exports
from floorstats.sources.inputs import Inputs
from floorstats.sources.scratch import scratch_folder
from floorstats.sources.state import State


def run_upload(
    spark: SparkSession,
    data_dir: str,
    snapshot_through: date = defaults.LAST_SCAN_DAY,
    today: date = defaults.UPLOAD_DAY,
    purge_cutoff: date | None = defaults.PURGE_CUTOFF,
) -> DataFrame:
    """Run the upload job end to end on pending exports and return the stored daily results."""
    inputs = Inputs(spark, data_dir)
    state = create_loaded_state(inputs, snapshot_through)
    inbox = create_populated_inbox(inputs)
    log = inputs["manual_log"]
    return upload.run_upload(
        spark, inbox.folder, state.folder, log, today, purge_cutoff
    )


def upload_after_purge(
    spark: SparkSession,
    data_dir: str,
    snapshot_through: date = defaults.LAST_SCAN_DAY,
    second_upload_start: date = defaults.SECOND_UPLOAD,
    today: date = defaults.UPLOAD_DAY,
    purge_cutoff: date | None = defaults.PURGE_CUTOFF,
) -> DataFrame:
    """Show how a second upload changes each snapshot row when purged days are not protected."""
    inputs = Inputs(spark, data_dir)
    inbox = Inbox(spark, scratch_folder(spark, "inbox"))
    state = create_loaded_state(inputs, snapshot_through)
    upload_args = (
        spark,
        inbox.folder,
        state.folder,
        inputs["manual_log"],
        today,
        purge_cutoff,
    )
    is_first_batch = F.col("loaded_at") < timestamp_ntz_literal(second_upload_start)
    snapshots = []
    for run_id, batch_filter in (
        ("first", is_first_batch),
        ("second", ~is_first_batch),
    ):
        inbox.hand_in(inputs["export_files"].filter(batch_filter))
        upload.run_upload(*upload_args, spare_purged_days=False, run_id=run_id)
        snapshots.append(state.daily_snapshot.read())
    return compute_upload_effect(*snapshots, state.last_additions.read())


def read_scan_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV exports into typed scans, with a rejection reason for each invalid line."""
    lines = parse_exports(create_populated_inbox(Inputs(spark, data_dir)).text())
    upload.quarantine_lines(State.scratch(spark), lines)
    return lines.drop("file_path", "text")


def record_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending exports and log each file's uploader and line outcomes."""
    inputs = Inputs(spark, data_dir)
    state = create_state_with_history(inputs)
    upload.log_uploads(
        state, upload.append_uploads(state, create_populated_inbox(inputs))
    )
    return state.load_log.read()


def load_box_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store receivers' box scans with their work day and flags."""
    return _load_history(Inputs(spark, data_dir), BOX)


def load_dest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store forklift destination scans with their work day and flags."""
    return _load_history(Inputs(spark, data_dir), DEST).drop("qa_mark")


def purge_scan_history(
    spark: SparkSession, data_dir: str, cutoff: date | None = defaults.PURGE_CUTOFF
) -> DataFrame:
    """Purge old box and destination scans, and count deleted and retained rows per month."""
    state = create_state_with_history(Inputs(spark, data_dir))
    before_purge = state.scan_history.read()
    history.purge_history(state, cutoff)
    return summarize_purge(before_purge, state.scan_history.read())


def _load_history(inputs: Inputs, kind: str) -> DataFrame:
    """Load a scan table in two batches: a backfill, then the last day's uploads."""
    state = State.scratch(inputs.spark)
    scans = inputs.scans((kind,))
    last_load_date = scans.agg(F.max("loaded_at").cast("date")).first()[0] or date.max
    is_backfill = F.col("loaded_at") < timestamp_ntz_literal(last_load_date)
    for batch in (scans.filter(is_backfill), scans.filter(~is_backfill)):
        history.load_scans(state, batch)
    return state.scan_history.read().drop("kind", "loaded_at", "line_no")
