"""Streaming ingestion of scanner exports."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from floorstats.functions.clock import local_today
from floorstats.functions.days import DateRanges
from floorstats.jobs import refresh, upload
from floorstats.jobs.history import purge_history, purged_before
from floorstats.jobs.roster import track_logins
from floorstats.operators.edits import filter_accepted
from floorstats.rules import RULES, Rules
from floorstats.sources.inbox import STANDARD_LAYOUT, ExportLayout, Inbox
from floorstats.sources.state import State
from floorstats.streaming.runner import StreamJob


def ingest_exports(
    state: State,
    inbox: Inbox,
    files_per_batch: int = 1_000,
    layout: ExportLayout = STANDARD_LAYOUT,
    rules: Rules = RULES,
) -> StreamJob:
    """Stream exports from an inbox, quarantining rejected records and appending new scans."""

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        receipts = upload.get_unlogged_receipts(state, inbox)
        upload.load_raw_lines(
            state, batch_df, receipts, purged_before(state), layout, rules
        )

    source = inbox.text_stream(files_per_batch)
    return StreamJob(source, apply_batch, state.stream_checkpoint("ingest_exports"))


def watch_uploads(
    state: State,
    inbox: Inbox,
    read_log: Callable[[], DataFrame],
    today: date | None = None,
    purge_cutoff: date | None = None,
    files_per_batch: int = 1_000,
    layout: ExportLayout = STANDARD_LAYOUT,
    rules: Rules = RULES,
) -> StreamJob:
    """Run the full upload pipeline as a stream: append, refresh, register logins, log and purge.

    Lines dated before ``purge_cutoff`` are quarantined as ``expired``. ``today`` defaults to the
    warehouse's local date. Uploads are logged with their micro-batch; those with an empty file or
    a late-arriving receipt are logged once the stream has caught up.
    """

    def get_retention_cutoff() -> date | None:
        return max(filter(None, (purge_cutoff, purged_before(state))), default=None)

    def refresh_snapshots(days: DateRanges) -> None:
        now = datetime.now(UTC)
        as_of_date = today or local_today(now, rules)
        refresh.refresh_when_due(state, read_log(), days, as_of_date, now, rules)

    def finalize_ingest(result: upload.IngestResult) -> None:
        refresh_snapshots(result.days)
        track_logins(state, filter_accepted(result.lines))
        upload.log_uploads(state, result)

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        receipts = upload.get_unlogged_receipts(state, inbox)
        result = upload.load_raw_lines(
            state, batch_df, receipts, get_retention_cutoff(), layout, rules
        )
        batch_receipts = receipts.join(batch_df.select("load_id").distinct(), "load_id")
        finalize_ingest(replace(result, receipts=batch_receipts))

    def run_maintenance() -> None:
        if not upload.get_unlogged_receipts(state, inbox).isEmpty():
            finalize_ingest(
                upload.append_uploads(
                    state, inbox, get_retention_cutoff(), layout, rules
                )
            )
        refresh_snapshots(DateRanges())
        refresh.drop_inactive_workers(state)
        purge_history(state, purge_cutoff)

    source = inbox.text_stream(files_per_batch)
    return StreamJob(
        source, apply_batch, state.stream_checkpoint("watch_uploads"), run_maintenance
    )
