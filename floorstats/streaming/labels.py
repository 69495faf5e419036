"""Streaming label tracking that handles out-of-order scans."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import timestamp_ntz_literal
from floorstats.functions.days import DateRanges, count_rows_per_day
from floorstats.operators import tracking
from floorstats.operators.lookups import prefilter_by_keys
from floorstats.rules import RULES, Rules
from floorstats.sources.scratch import spool
from floorstats.sources.state import State
from floorstats.streaming.runner import StreamJob


def track_positions(state: State, scans: DataFrame) -> StreamJob:
    """Maintain one row per label with its latest location."""

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        state.label_positions.append(tracking.positions(batch_df))

    return StreamJob(scans, apply_batch, state.stream_checkpoint("label_positions"))


def watch_putaways(
    state: State, scans: DataFrame, allowed_days: int = 1, rules: Rules = RULES
) -> StreamJob:
    """Maintain alerts for received labels with no forklift move by the putaway deadline.

    Receipt and move scans can arrive in either order, so each micro-batch appends idempotent
    aggregates of both. Every label in the batch is then re-evaluated, and its alert is created,
    updated or cleared.
    """

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        state.label_receipts.append(tracking.receipts(batch_df))
        state.label_move_days.append(tracking.get_daily_move_bounds(batch_df, rules))

        receipts = spool(
            state.label_receipts.read_keys(batch_df.select("lpn").distinct())
        )
        daily_counts = count_rows_per_day(receipts, "received_at")
        candidate_moves = state.label_move_days.read_days(
            DateRanges.of(daily_counts).extended(allowed_days)
        )
        moves = prefilter_by_keys(
            candidate_moves, receipts, ["lpn"], size=sum(daily_counts.values())
        )
        alerts = state.putaway_alerts
        overdue_receipts = tracking.find_overdue_receipts(receipts, moves, allowed_days)
        alert_changes = tracking.diff_alerts(
            alerts.read_keys(receipts), overdue_receipts
        )
        alerts.append(alert_changes.withColumn("revision", F.lit(alerts.version())))

    return StreamJob(scans, apply_batch, state.stream_checkpoint("putaway_alerts"))


def overdue_putaways(state: State, now: datetime) -> DataFrame:
    """Return alerts overdue as of ``now``, in warehouse local time.

    Deadlines are checked at read time, so an alert can become overdue without a new scan.
    """
    return (
        state.putaway_alerts.read()
        .filter(F.col("due_at") < timestamp_ntz_literal(now))
        .drop("revision")
    )
