"""Upload job that ingests scanner exports from an inbox and refreshes productivity."""

import logging
import time
import zlib
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorstats.functions.days import ALL_DATES, DateRanges
from floorstats.jobs import refresh
from floorstats.jobs.history import (
    append_scans,
    expired_scan_checks,
    purge_history,
    purged_before,
)
from floorstats.jobs.roster import track_logins
from floorstats.operators.audits import (
    added_scans,
    summarize_loads,
    reconcile_snapshot_with_history,
)
from floorstats.operators.edits import filter_accepted, refused, add_reject_reason
from floorstats.operators.lookups import join_lookup
from floorstats.rules import RULES, Rules
from floorstats.sources.inbox import (
    STANDARD_LAYOUT,
    ExportLayout,
    Inbox,
    find_misnamed_files,
    parse_exports,
    parse_receipts,
)
from floorstats.sources.scratch import spool, temporary_spools
from floorstats.sources.state import State

_LAST_RUN = "last_run"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Receipts, parsed lines and affected days for the uploads ingested in one run."""

    receipts: DataFrame
    lines: DataFrame
    days: DateRanges
    duration_ms: int


def run_upload(
    spark: SparkSession,
    inbox_dir: str,
    state_dir: str,
    manual_log: DataFrame,
    today: date,
    purge_cutoff: date | None = None,
    spare_purged_days: bool = True,
    run_id: str | None = None,
    layout: ExportLayout = STANDARD_LAYOUT,
    rules: Rules = RULES,
) -> DataFrame:
    """Ingest new uploads, refresh downstream tables, and return a reconciliation report.

    By default, snapshot rows for purged days are preserved and late-arriving lines for those days
    are quarantined as ``expired``. With ``spare_purged_days=False``, those lines are appended and
    the snapshot is synced with the remaining history.

    The load log marks an upload as complete. It is written after the snapshots and before the
    purge, so a retry neither skips a refresh nor recomputes a purged day. A call with no new
    uploads is treated as a retry of the last run, unless it has a different ``run_id``.
    """
    inbox = Inbox(spark, inbox_dir)
    state = State(spark, state_dir)
    retention_start = purged_before(state) if spare_purged_days else None
    with temporary_spools():
        ingest_result = append_uploads(state, inbox, retention_start, layout, rules)
        is_new_run = run_id not in (None, state.load_log.properties().get(_LAST_RUN))
        days = ingest_result.days.first_to_last()
        now = datetime.now(UTC)
        if spare_purged_days:
            refresh.refresh_when_due(state, manual_log, days, today, now, rules)
        if is_new_run or not ingest_result.receipts.isEmpty():
            if not spare_purged_days:
                view = refresh.build_productivity_view(
                    state, manual_log, ALL_DATES, rules
                )
                refresh.sync_snapshots_with_view(state, view, days.clip(end=today), now)
            track_logins(state, filter_accepted(ingest_result.lines), now)
            refresh.drop_inactive_workers(state)
            history_df = state.scan_history.read_days(ingest_result.days)
            state.last_additions.replace(
                added_scans(history_df, ingest_result.receipts)
            )
            log_uploads(state, ingest_result, run_id)
    purge_history(state, purge_cutoff)
    additions = state.last_additions.read()
    retained_additions = additions.filter(
        ALL_DATES.clip(start=purged_before(state)).cover("work_day")
    )
    return reconcile_snapshot_with_history(
        state.daily_snapshot.read(), state.scan_history.read(), retained_additions
    )


def quarantine_lines(state: State, lines: DataFrame) -> None:
    """Quarantine rejected lines with their reason and raw text (or parsed fields, if expired)."""
    state.refused_lines.insert_missing(refused(lines))


def get_unlogged_receipts(state: State, inbox: Inbox) -> DataFrame:
    """Return receipts for uploads that are not yet in the load log.

    The stream checkpoint tracks processed receipt files, so each is read only once.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        receipts = parse_receipts(batch_df)
        state.refused_files.insert_missing(refused(receipts).distinct())
        state.receipts.append(filter_accepted(receipts))

    checkpoint = state.stream_checkpoint(
        f"receipts-{zlib.crc32(inbox.folder.encode()):08x}"
    )
    writer = (
        inbox.receipt_stream()
        .writeStream.foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=checkpoint).awaitTermination()
    return spool(
        state.receipts.read().join(state.load_log.read(), "load_id", "left_anti")
    )


def load_raw_lines(
    state: State,
    raw_lines: DataFrame,
    receipts: DataFrame,
    retention_start: date | None = None,
    layout: ExportLayout = STANDARD_LAYOUT,
    rules: Rules = RULES,
    needs_receipt: bool = False,
) -> IngestResult:
    """Parse raw inbox lines and append them to the scan history in upload order.

    Misnamed files, malformed lines and scans before ``retention_start`` are quarantined. With
    ``needs_receipt``, lines from uploads not in ``receipts`` are left for their own run.
    """
    start_time = time.monotonic()
    state.refused_files.insert_missing(find_misnamed_files(raw_lines))
    parsed_df = add_reject_reason(
        parse_exports(raw_lines, layout), expired_scan_checks(retention_start)
    )
    load_times = receipts.select("load_id", "loaded_at")
    joined_df = join_lookup(
        parsed_df, load_times, ["load_id"], "inner" if needs_receipt else "left"
    )
    lines = spool(joined_df, "zstd")
    quarantine_lines(state, lines)
    days = append_scans(state, filter_accepted(lines).drop("file_path", "text"), rules)
    return IngestResult(
        receipts, lines, days, int(1000 * (time.monotonic() - start_time))
    )


def append_uploads(
    state: State,
    inbox: Inbox,
    retention_start: date | None = None,
    layout: ExportLayout = STANDARD_LAYOUT,
    rules: Rules = RULES,
) -> IngestResult:
    """Ingest uploads that are not yet in the load log."""
    receipts = get_unlogged_receipts(state, inbox)
    _log.info("%s: loading %d new uploads", inbox.folder, receipts.count())
    raw_lines = inbox.text_of(receipts)
    return load_raw_lines(
        state, raw_lines, receipts, retention_start, layout, rules, needs_receipt=True
    )


def log_uploads(
    state: State, ingest_result: IngestResult, run_id: str | None = None
) -> None:
    """Append one audit row per upload. Files loaded in the same batch report the same duration."""
    summary = summarize_loads(
        ingest_result.receipts,
        ingest_result.lines,
        state.scan_history.read_days(ingest_result.days),
    )
    audit_df = summary.withColumn("duration_ms", F.lit(ingest_result.duration_ms))
    state.load_log.append(audit_df, None if run_id is None else {_LAST_RUN: run_id})
