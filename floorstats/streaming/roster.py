"""Streaming updates to the worker master table from scans and edits."""

from pyspark.sql import DataFrame

from floorstats.jobs.roster import apply_worker_edits, track_logins
from floorstats.sources.state import State
from floorstats.streaming.runner import StreamJob


def detect_pending(state: State, scans: DataFrame) -> StreamJob:
    """Register unknown logins on their first scan and track first and last scan times."""

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        track_logins(state, batch_df)

    return StreamJob(scans, apply_batch, state.stream_checkpoint("detect_pending"))


def merge_worker_edits(state: State, edits: DataFrame) -> StreamJob:
    """Merge upserts and deletes into the worker master table.

    The most recent edit takes precedence, regardless of arrival order.
    """

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        apply_worker_edits(state, batch_df)

    return StreamJob(edits, apply_batch, state.stream_checkpoint("worker_edits"))
