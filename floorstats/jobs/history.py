"""Incremental loading and retention for the scan history."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import timestamp_ntz_literal
from floorstats.functions.days import DateRanges, count_rows_per_day
from floorstats.functions.scans import SCAN_KEY, derived_columns, is_complete, move_day
from floorstats.operators.edits import filter_accepted, refused, add_reject_reason
from floorstats.operators.hot_keys import ROWS_PER_TASK
from floorstats.operators.lookups import bloom_filter_by_keys
from floorstats.operators.scans import missing_field_reasons, find_new_scans
from floorstats.rules import RULES, Rules
from floorstats.sources.scratch import temporary_spools
from floorstats.sources.state import State
from floorstats.sources.stored import WeeklyTable

_PURGED_BEFORE = "purged_before"
# Batches averaging fewer rows per file than this are repartitioned by time to avoid small files.
_LEAST_ROWS_PER_FILE = 5_000

_log = logging.getLogger(__name__)


def load_scans(state: State, scans: DataFrame, rules: Rules = RULES) -> DateRanges:
    """Validate a batch, append its new scans, and return the dates of all accepted scans.

    Incomplete rows and scans for purged dates are quarantined.
    """
    validated_df = add_reject_reason(
        scans, missing_field_reasons() | expired_scan_checks(purged_before(state))
    )
    state.refused_scans.insert_missing(refused(validated_df))
    return append_scans(state, filter_accepted(validated_df), rules)


def expired_scan_checks(cutoff: date | None) -> dict[str, Column]:
    """Return a check rejecting scans before the purge cutoff, whose days cannot be recomputed."""
    return (
        {}
        if cutoff is None
        else {"expired": F.col("moved_at") < timestamp_ntz_literal(cutoff)}
    )


def append_scans(state: State, scans: DataFrame, rules: Rules = RULES) -> DateRanges:
    """Append complete scans not yet in the history and return the dates of all complete scans.

    For large batches, scans that have no duplicates are written without a shuffle.
    """
    table = state.scan_history
    batch_df = scans.filter(is_complete())
    daily_counts = count_rows_per_day(batch_df, "moved_at")
    days, candidates_df = find_duplicate_candidates(table, batch_df, daily_counts)
    if row_count := sum(daily_counts.values()):
        dated_df = batch_df.withColumn("work_day", move_day())
        avoid_shuffle = (
            row_count > ROWS_PER_TASK
            and row_count >= _LEAST_ROWS_PER_FILE * table.files_for(dated_df)
        )
        with temporary_spools():
            new_scans = find_new_scans(
                batch_df, candidates_df, avoid_shuffle
            ).withColumns(derived_columns(rules))
            table.append(new_scans, rebalance=False)
    return days


def find_duplicate_candidates(
    table: WeeklyTable,
    batch_df: DataFrame,
    daily_counts: Mapping[date, int] | None = None,
) -> tuple[DateRanges, DataFrame]:
    """Return the dates in a batch of complete scans and the stored scans it may duplicate.

    Only those dates are read. Unless the batch is very large, a Bloom filter on its keys is also
    applied, so that a single late scan does not shuffle a full day of history. Row counts are
    computed from the batch unless ``daily_counts`` is provided.
    """
    if daily_counts is None:
        daily_counts = count_rows_per_day(batch_df, "moved_at")
    days = DateRanges.of(daily_counts)
    if not table.weeks_touching(days):
        return days, table.read(partitions=())
    return days, bloom_filter_by_keys(
        table.read_days(days), batch_df, SCAN_KEY, size=sum(daily_counts.values())
    )


def purge_history(state: State, cutoff: date | None) -> None:
    """Delete scans dated before ``cutoff``. Does nothing if ``cutoff`` is None.

    Drops earlier weekly partitions and rewrites only the cutoff's partition, in a single commit.
    """
    if cutoff is None:
        return
    history = state.scan_history
    affected_weeks = [
        week for week in history.partitions() if date.fromisoformat(week) < cutoff
    ]
    is_retained = DateRanges.between(cutoff, date.max).cover("work_day")
    watermark = max(cutoff, purged_before(state) or cutoff)
    if (
        watermark == purged_before(state)
        and history.read(affected_weeks).filter(~is_retained).isEmpty()
    ):
        return
    boundary_weeks = [
        week
        for week in history.weeks_touching(DateRanges.of([cutoff]))
        if week in affected_weeks
    ]
    retained_df = history.read(boundary_weeks).filter(is_retained)
    history.replace(
        retained_df, affected_weeks, {_PURGED_BEFORE: str(watermark)}, rebalance=False
    )
    _log.info(
        "%s: purged the scans before %s from %d weeks",
        history.path,
        cutoff,
        len(affected_weeks),
    )


def purged_before(state: State) -> date | None:
    """Return the date before which scans were purged, or None if no purge has run."""
    watermark = state.scan_history.properties().get(_PURGED_BEFORE)
    return None if watermark is None else date.fromisoformat(watermark)
