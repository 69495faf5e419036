"""Streaming updates to productivity metrics from scans and manual log entries.

Each micro-batch only identifies the stale worker-days or hours. These are recomputed from stored
rows rather than incremented, so duplicate scans and replayed batches are never double-counted.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import hour_start, local_today
from floorstats.functions.days import DateRanges
from floorstats.functions.measures import WORKER_DAY_KEY, round_move_counts
from floorstats.functions.scans import (
    SCAN_KEY,
    derived_columns,
    is_complete,
    is_valid_move,
    move_day,
)
from floorstats.jobs.history import load_scans, find_duplicate_candidates
from floorstats.jobs.refresh import read_history_credits, refresh_when_due
from floorstats.operators.credits import (
    PALLET_TOTALS,
    aggregate_credits_by_name,
    resolve_names,
    compute_scan_credits,
)
from floorstats.operators.lookups import can_prefilter, prefilter_by_keys
from floorstats.operators.productivity import (
    drop_undated_rows,
    compute_daily_rates,
    worker_days,
)
from floorstats.operators.scans import get_valid_scans
from floorstats.operators.workload import hourly_throughput
from floorstats.rules import RULES, Rules
from floorstats.sources.scratch import spool
from floorstats.sources.state import State
from floorstats.streaming.runner import StreamJob


def refresh_productivity(
    state: State,
    scans: DataFrame,
    manual_log: DataFrame,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    rules: Rules = RULES,
) -> StreamJob:
    """Store new scans and refresh the affected workers' daily and weekly snapshots.

    Refreshes for future dates are deferred until those dates are reached.
    """

    def refresh_snapshots(
        days: DateRanges, affected_keys: DataFrame | None = None
    ) -> None:
        now = clock()
        refresh_when_due(
            state, manual_log, days, local_today(now, rules), now, rules, affected_keys
        )

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        days = load_scans(state, batch_df, rules)
        row_count = batch_df.count()
        if can_prefilter(row_count):
            # Read this batch's rows from history, including any stored before a restart.
            batch_scans = prefilter_by_keys(
                state.scan_history.read_days(days),
                batch_df,
                ["kind", "scan_id"],
                row_count,
            )
        else:
            complete_scans = batch_df.filter(is_complete() & days.cover("moved_at"))
            batch_scans = complete_scans.withColumns(derived_columns(rules))
        credits = compute_scan_credits(batch_scans.filter("in_shift AND is_valid"))
        affected_keys = spool(credits.select(*WORKER_DAY_KEY).distinct())
        refresh_snapshots(DateRanges.found_in(affected_keys, "work_day"), affected_keys)

    checkpoint = state.stream_checkpoint("refresh_productivity")
    return StreamJob(
        scans, apply_batch, checkpoint, upkeep=lambda: refresh_snapshots(DateRanges())
    )


def count_hourly_throughput(
    state: State, scans: DataFrame, rules: Rules = RULES
) -> StreamJob:
    """Store new valid scan keys and recompute move and login counts for the affected hours."""

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        counted_keys = state.counted_keys
        valid_scans = batch_df.filter(is_complete() & is_valid_move(rules))
        days, duplicate_candidates = find_duplicate_candidates(
            counted_keys, valid_scans
        )
        new_scans = get_valid_scans(batch_df, rules).join(
            duplicate_candidates, list(SCAN_KEY), "left_anti"
        )
        counted_keys.append(new_scans.withColumn("work_day", move_day()))
        hours = spool(
            valid_scans.select(hour_start("moved_at").alias("moved_at")).distinct()
        )
        hourly_counts = hourly_throughput(
            prefilter_by_keys(
                counted_keys.read_days(days), hours, [hour_start("moved_at")]
            )
        )
        affected_keys = hours.toDF("hour_start")
        state.hourly_throughput.merge(
            hourly_counts.join(affected_keys, "hour_start", "left_semi"), affected_keys
        )

    return StreamJob(scans, apply_batch, state.stream_checkpoint("hourly_throughput"))


def recalculate_logged_days(
    state: State,
    manual_log: DataFrame,
    scan_credits: DataFrame | None = None,
    rules: Rules = RULES,
) -> StreamJob:
    """Recompute each worker-day that receives credits from the manual log.

    Identical log entries represent separate work, so replays are detected by micro-batch ID.
    If ``scan_credits`` is omitted, it is derived from the stored scan history.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = spool(aggregate_credits_by_name(drop_undated_rows(batch_df), rules))
        aliases = state.aliases.read()
        affected_keys = spool(
            resolve_names(totals, aliases, ()).select(*WORKER_DAY_KEY).distinct()
        )
        days = DateRanges.found_in(affected_keys, "work_day")
        key_count = affected_keys.count()
        state.log_mentions.insert_missing(
            totals.withColumn("batch_id", F.lit(batch_id))
        )
        log_credits = state.log_mentions.read_days(days).drop("batch_id")
        move_credits = (
            read_history_credits(state, days) if scan_credits is None else scan_credits
        )
        credit_dfs = move_credits.filter(days.cover("work_day")), resolve_names(
            log_credits, aliases, PALLET_TOTALS
        )
        daily_totals = worker_days(
            *(
                prefilter_by_keys(df, affected_keys, WORKER_DAY_KEY, key_count)
                for df in credit_dfs
            )
        )
        affected_totals = daily_totals.join(
            affected_keys, list(WORKER_DAY_KEY), "left_semi"
        )
        daily_rates = compute_daily_rates(
            affected_totals,
            state.workers.read(),
            state.schedule.read(),
            keep=["credits"],
        )
        state.credited_days.merge(
            daily_rates.withColumns(round_move_counts()), affected_keys
        )

    return StreamJob(manual_log, apply_batch, state.stream_checkpoint("logged_days"))
