"""Tests for log syncs, schedule changes, fractional pallets and reports on stored tables."""

from datetime import date, datetime
from functools import partial

import pytest

from floorstats.functions.days import ALL_DATES
from floorstats.jobs import corrections, serving
from floorstats.jobs.history import purge_history
from floorstats.jobs.initial_load import initial_load, store_schedule
from floorstats.jobs.refresh import refresh_days, refresh_range
from floorstats.operators.snapshots import diff_snapshot_pallets
from floorstats.sources.schemas import EXACT_LOG
from tests.support.example import LOG_LINES
from tests.support.stops import run_with_crashes
from tests.support.tables import make_dataframe, collect_sorted_rows
from tests.support.traffic import measure_shuffle

TODAY = date(2024, 1, 25)


@pytest.fixture
def loaded(state, example):
    initial_load(state, example, TODAY)
    return state


def test_sync_log_restates_purged_days_and_defers_future_days(spark, loaded):
    purge_history(loaded, date(2024, 1, 17))
    new_lines = [
        ("2024-01-26", "IN", None, 6, None, "BETO"),
        (None, "IN", None, 1, None, "BETO"),
    ]
    log_df = make_dataframe(
        spark, "manual_log", [*LOG_LINES[1:-1], LOG_LINES[-2], *new_lines]
    )
    sync = partial(corrections.sync_log, spark, loaded.folder, log_df)
    restated_df = run_with_crashes(partial(sync, TODAY), "manual_log", "daily_snapshot")

    assert collect_sorted_rows(
        restated_df, "username", "work_day", "action", "moves_before", "total_moves"
    ) == [
        ("ANA", "2024-01-15", "changed", 24, 14),
        ("BETO", "2024-01-16", "changed", 4, 8),
        ("BETO", "2024-01-17", "deleted", 0, None),
    ]
    assert loaded.manual_log.read().count() == 9 and sync(TODAY).isEmpty()
    run_with_crashes(partial(sync, date(2024, 1, 26)), "weekly_snapshot")
    assert collect_sorted_rows(loaded.weekly_snapshot.read(), "total_moves") == [
        (6,),
        (27,),
        (28,),
    ]


def test_snapshot_diff_shuffles_only_reported_columns(spark):
    def make_snapshot(pallets_expr: str):
        return spark.range(5_000).selectExpr(
            "string(id) AS username",
            "DATE'2024-01-15' AS work_day",
            "sha2(string(id), 512) AS full_name",
            *(
                f"{pallets_expr} AS {name}"
                for name in ("pallets_out", "total_moves", "moves_per_hour")
            ),
            "0 AS pallets_in",
        )

    restated_df = diff_snapshot_pallets(
        make_snapshot("1"), make_snapshot("if(id = 7, 2, 1)")
    )
    assert 0 < measure_shuffle(spark, restated_df.collect).size < 50 * 10_000
    assert collect_sorted_rows(restated_df) == [
        ("7", "2024-01-15", "changed", 1, 2, 0, 2, 2)
    ]


def test_schedule_change_is_limited_to_date_range_and_idempotent(
    spark, loaded, example
):
    edits = [
        (1, "2024-02-01", "save", 2, "5.00", None),
        (2, "2024-02-01", "delete", 1, None, None),
        (3, "2024-02-02", "save", 2, "99.99", "10.01"),
        (4, "2024-02-02", "save", 8, "1.00", None),
    ]
    args = (
        loaded,
        make_dataframe(spark, "schedule_edits", edits),
        date(2024, 1, 16),
        None,
        TODAY,
    )
    run_with_crashes(
        partial(corrections.change_schedule, *args), "schedule", "weekly_snapshot"
    )
    versions = loaded.schedule.version(), loaded.daily_snapshot.version()
    store_schedule(loaded, example)
    corrections.change_schedule(*args)

    assert (loaded.schedule.version(), loaded.daily_snapshot.version()) == versions
    daily_df = loaded.daily_snapshot.read().filter("username = 'ANA'")
    hours = collect_sorted_rows(daily_df, "work_day", "effective_hours")
    assert hours[:2] == [("2024-01-15", "7.65"), ("2024-01-16", "4.25")]
    rejected_df = loaded.edits("schedule_edits").quarantine.read()
    assert collect_sorted_rows(rejected_df, "reject_reason") == [
        ("bad_weekday",),
        ("too_many_hours",),
    ]


def test_fractional_pallets_are_exact_in_detail_and_rounded_in_snapshot(spark, loaded):
    day = date(2024, 1, 23)
    lines = [
        (day, "OUT", "EASY", "1.25", "ANA", None),
        (day, "IN", None, "-0.50", None, "ANA"),
    ]
    refresh_range(
        loaded, make_dataframe(spark, EXACT_LOG, lines), day, day, datetime(2024, 2, 1)
    )
    metric_cols = ("pallets_out", "pallets_in", "total_moves", "moves_per_hour")
    assert collect_sorted_rows(loaded.daily_detail.read(), *metric_cols) == [
        ("2.50", "-0.50", "2.00", "0.26")
    ]
    assert (3, -1, 2, "0.26") in collect_sorted_rows(
        loaded.daily_snapshot.read(), *metric_cols
    )


def test_reports_read_only_required_week_partitions(spark, loaded, example):
    refresh_days(loaded, example["manual_log"], ALL_DATES, datetime(2025, 1, 1))
    dashboard_df = serving.dashboard(
        spark, loaded.folder, date(2024, 1, 16), date(2024, 1, 16)
    )
    leaderboard_df = serving.leaderboard(loaded, 2024, 1)

    assert collect_sorted_rows(
        dashboard_df, "grain", "period_start", "total_moves", "log_lines"
    ) == [
        ("day", "2024-01-16", 16, 2),
        ("week", "2024-01-15", 61, None),
    ]
    assert collect_sorted_rows(leaderboard_df, "username", "total_moves") == [
        ("ANA", 14),
        ("BETO", 5),
    ]
    for file in dashboard_df.inputFiles() + leaderboard_df.inputFiles():
        assert "part=2024-01-15" in file and "scan_history" not in file
