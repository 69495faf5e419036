"""Jobs that refresh the daily snapshot, daily detail and weekly snapshot tables."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import clamp_end, local_today
from floorstats.functions.days import ALL_DATES, DateRanges
from floorstats.functions.measures import WORKER_DAY_KEY
from floorstats.jobs.history import purged_before
from floorstats.operators.credits import compute_pallet_credits, compute_scan_credits
from floorstats.operators.lookups import can_prefilter, prefilter_by_keys
from floorstats.operators.productivity import (
    get_active_workers,
    drop_undated_rows,
    compute_daily_rates,
    compute_weekly_productivity,
    worker_days,
)
from floorstats.operators.snapshots import (
    Refresh,
    plan_detail_refresh,
    plan_snapshot_refresh,
    with_computed_at,
)
from floorstats.rules import RULES, Rules
from floorstats.sources.downloads import DetailDownloads
from floorstats.sources.scratch import materialize
from floorstats.sources.state import State
from floorstats.sources.stored import WeeklyTable

_DEFERRED_DAYS = "deferred_days"
_WORKERS_VERSION = "workers_version"

_log = logging.getLogger(__name__)


def read_history_credits(state: State, days: DateRanges) -> DataFrame:
    """Compute credits for ``days`` from the scan history, which is already deduplicated."""
    return compute_scan_credits(
        state.scan_history.read_days(days).filter("in_shift AND is_valid")
    )


def build_productivity_view(
    state: State, manual_log: DataFrame, days: DateRanges, rules: Rules = RULES
) -> DataFrame:
    """Compute daily productivity for ``days`` from the stored tables and the manual log."""
    pallet_credits = compute_pallet_credits(
        manual_log.filter(days.cover("work_day")), state.aliases.read(), rules
    )
    return _compute_daily_rates(
        state, read_history_credits(state, days), pallet_credits
    )


def clamped_range(
    start: date | None, end: date | None, now: datetime, rules: Rules = RULES
) -> DateRanges:
    """Return the range ``start`` through ``end``, capped at the warehouse's current local date."""
    return DateRanges.between(start, clamp_end(end, local_today(now, rules)))


def refresh_snapshot(
    state: State,
    view: DataFrame,
    start: date | None,
    end: date | None,
    now: datetime,
    rules: Rules = RULES,
) -> int:
    """Upsert the clamped range and delete rows missing from ``view``, regardless of date.

    Returns the number of rows upserted, including unchanged rows.
    """
    table = state.daily_snapshot
    days = clamped_range(start, end, now, rules)
    return _commit(table, plan_snapshot_refresh(table.read(), view, days, now))


def refresh_detail(
    state: State, view: DataFrame, start: date | None, end: date | None, now: datetime
) -> int:
    """Upsert the range, including future days, without deletes. Returns the upserted row count."""
    table = state.daily_detail
    days = DateRanges.between(start, end)
    return _commit(table, plan_detail_refresh(table.read_days(days), view, days, now))


def recompute_weeks(state: State, days: DateRanges) -> None:
    """Rebuild every week that overlaps ``days`` from the daily snapshot."""
    weeks = days.whole_weeks()
    if weeks:
        weekly_df = compute_weekly_productivity(state.daily_snapshot.read_days(weeks))
        state.weekly_snapshot.replace(
            weekly_df, state.weekly_snapshot.weeks_touching(weeks)
        )


def recalculate(
    state: State,
    view: DataFrame,
    start: date | None,
    end: date | None,
    now: datetime,
    rules: Rules = RULES,
) -> int:
    """Run ``refresh_snapshot`` and rebuild the weeks in range. Returns the daily upsert count."""
    upserted_count = refresh_snapshot(state, view, start, end, now, rules)
    recompute_weeks(state, clamped_range(start, end, now, rules))
    return upserted_count


def sync_snapshots_with_view(
    state: State, view: DataFrame, days: DateRanges, now: datetime
) -> None:
    """Upsert ``days``, delete rows of any date missing from ``view``, and rebuild all weeks."""
    table = state.daily_snapshot
    _commit(table, plan_snapshot_refresh(table.read(), view, days, now))
    recompute_weeks(state, ALL_DATES)


def refresh_days(
    state: State,
    manual_log: DataFrame,
    days: DateRanges,
    now: datetime,
    rules: Rules = RULES,
    affected_keys: DataFrame | None = None,
) -> int:
    """Incrementally refresh both snapshots from the scan history, reading only ``days``.

    ``affected_keys`` optionally lists the worker days that may have changed. If it is small enough,
    all other rows are filtered out before any shuffle. Purged days are skipped because the snapshot
    holds their only remaining data. Returns the number of daily rows upserted.
    """
    days = days.clip(start=purged_before(state))
    if not days:
        return 0
    table = state.daily_snapshot
    pallet_credits = compute_pallet_credits(
        manual_log.filter(days.cover("work_day")), state.aliases.read(), rules
    )
    inputs = table.read_days(days), read_history_credits(state, days), pallet_credits
    overwrite_days = affected_keys is None or not can_prefilter(
        key_count := affected_keys.count()
    )
    if not overwrite_days:
        inputs = (
            prefilter_by_keys(df, affected_keys, WORKER_DAY_KEY, key_count)
            for df in inputs
        )
    existing_df, *credits = inputs
    plan = plan_snapshot_refresh(
        existing_df, _compute_daily_rates(state, *credits), days, now
    )
    upserted_count = _commit(table, plan, overwrite_days)
    recompute_weeks(state, days)
    return upserted_count


def refresh_when_due(
    state: State,
    manual_log: DataFrame,
    days: DateRanges,
    today: date,
    now: datetime,
    rules: Rules = RULES,
    affected_keys: DataFrame | None = None,
) -> None:
    """Run ``refresh_days`` through today, deferring future days until a call finds them due."""
    table = state.daily_snapshot
    deferred = DateRanges.parse(table.properties().get(_DEFERRED_DAYS, ""))
    due = deferred.clip(end=today)
    refresh_days(
        state,
        manual_log,
        days.clip(end=today) | due,
        now,
        rules,
        None if due else affected_keys,
    )
    table.set_properties({_DEFERRED_DAYS: str((days | deferred).after(today))})


def restate_days(
    state: State,
    manual_log: DataFrame,
    days: DateRanges,
    now: datetime,
    rules: Rules = RULES,
) -> None:
    """Restate both snapshots after the manual log or hours change, including purged days.

    For purged days, scan counts come from the existing daily snapshot.
    """
    if not days:
        return
    table = state.daily_snapshot
    retained_days = days.clip(start=purged_before(state))
    existing_df = table.read_days(days)
    purged_df = existing_df.filter(
        ~retained_days.cover("work_day") & F.expr("box_moves + dest_moves > 0")
    )
    view = _compute_daily_rates(
        state,
        read_history_credits(state, retained_days),
        purged_df.select(*WORKER_DAY_KEY, "box_moves", "dest_moves"),
        compute_pallet_credits(
            manual_log.filter(days.cover("work_day")), state.aliases.read(), rules
        ),
    )
    _commit(table, plan_snapshot_refresh(existing_df, view, days, now, skip_equal=True))
    recompute_weeks(state, days)


def refresh_range(
    state: State,
    manual_log: DataFrame,
    start: date,
    end: date | None,
    now: datetime,
    rules: Rules = RULES,
) -> dict[str, int]:
    """Recompute a date range in all three tables from the scan history, skipping purged days.

    Returns the number of rows upserted in the daily snapshot and in the daily detail.
    """
    snapshot_count = refresh_days(
        state, manual_log, clamped_range(start, end, now, rules), now, rules
    )
    drop_inactive_workers(state)
    start = max(start, purged_before(state) or start)
    end = end or local_today(now, rules)
    view = build_productivity_view(
        state, manual_log, DateRanges.between(start, end), rules
    )
    return {
        "snapshot": snapshot_count,
        "detail": refresh_detail(state, view, start, end, now),
    }


def backfill(state: State, view: DataFrame, now: datetime) -> None:
    """Backfill both snapshots for newly accepted workers, leaving existing daily rows unchanged."""
    backfill_df = materialize(with_computed_at(drop_undated_rows(view), now))
    state.daily_snapshot.insert_missing(backfill_df)
    recompute_weeks(state, DateRanges.found_in(backfill_df, "work_day"))


def drop_inactive_workers(state: State) -> None:
    """Delete workers who are no longer active from both snapshots, across all dates.

    This requires full table scans, so it is skipped if the worker master is unchanged.
    """
    version = str(state.workers.version())
    if state.weekly_snapshot.properties().get(_WORKERS_VERSION) == version:
        return
    active_workers = get_active_workers(state.workers.read())
    for table in (state.daily_snapshot, state.weekly_snapshot):
        table.delete(table.read().join(active_workers, "username", "left_anti"))
    state.weekly_snapshot.set_properties({_WORKERS_VERSION: version})


def export_detail(
    detail: DataFrame,
    output_dir: str,
    username: str | None = None,
    day: date | None = None,
) -> DetailDownloads:
    """Write daily rows as one CSV folder per day, optionally filtered by worker or day."""
    export_df = drop_undated_rows(detail)
    if username is not None:
        export_df = export_df.filter(F.col("username") == F.upper(F.lit(username)))
    if day is not None:
        export_df = export_df.filter(DateRanges.of([day]).cover("work_day"))
    downloads = DetailDownloads(detail.sparkSession, output_dir)
    downloads.replace(export_df)
    return downloads


def _compute_daily_rates(state: State, *credits: DataFrame) -> DataFrame:
    return compute_daily_rates(
        worker_days(*credits), state.workers.read(), state.schedule.read()
    )


def _commit(table: WeeklyTable, plan: Refresh, overwrite_days: bool = False) -> int:
    """Apply a refresh plan in a single commit, rewriting only the affected weeks.

    Set ``overwrite_days`` when the changes cover entire days, to skip matching existing rows.
    """
    plan = Refresh(plan.stored, materialize(plan.changes))
    if overwrite_days:
        table.replace_days(plan.upserted(), table.days_in(plan.changes))
    else:
        table.merge(plan.upserted(), plan.changes)
    upserted_count = plan.upserted().count()
    _log.info("%s: %d rows upserted", table.path, upserted_count)
    return upserted_count
