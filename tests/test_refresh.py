"""Tests for refreshing and exporting the stored productivity tables."""

from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest

from floorstats.functions.days import DateRanges
from floorstats.jobs import refresh
from floorstats.operators import snapshots
from floorstats.plans.starting_points import build_daily_view
from tests.support.stops import run_with_crashes, stopping_before
from tests.support.tables import make_dataframe, collect_sorted_rows

START, END = date(2024, 1, 15), date(2024, 1, 31)
# Still January 17 in the warehouse's time zone.
NOW = datetime(2024, 1, 18, 2, 30)
COMPARED_COLUMNS = ("username", "work_day", "full_name", "total_moves")
OLD_ROWS = [
    ("ANA", "2023-06-01", "Old", 7),
    ("ANA", "2024-01-15", "Old", 1),
    ("ANA", "2024-01-20", "Old", 99),
    ("DINO", "2024-01-15", "Old", 5),
]


@pytest.fixture(scope="module")
def view(example):
    return build_daily_view(example).checkpoint()


@pytest.fixture
def stale(spark, state):
    schema = "username string, work_day date, full_name string, total_moves bigint"
    stale_df = make_dataframe(spark, schema, OLD_ROWS)
    state.daily_snapshot.replace(stale_df)
    state.daily_detail.replace(stale_df)
    return state


def test_snapshot_refresh_clamps_range_deletes_orphans_and_preserves_names(stale, view):
    for end in (END, None):
        assert refresh.refresh_snapshot(stale, view, START, end, NOW) == 5
        assert collect_sorted_rows(stale.daily_snapshot.read(), *COMPARED_COLUMNS) == [
            ("ANA", "2024-01-15", "Old", 24),
            ("ANA", "2024-01-16", "Ana", 12),
            ("ANA", "2024-01-20", "Old", 99),
            ("BETO", "2024-01-15", "Beto", 18),
            ("BETO", "2024-01-16", "Beto", 4),
            ("BETO", "2024-01-17", "Beto", 0),
        ]


def test_snapshot_refresh_without_start_date_only_deletes_orphans(stale, view):
    assert refresh.refresh_snapshot(stale, view, None, END, NOW) == 0
    assert (
        collect_sorted_rows(stale.daily_snapshot.read(), *COMPARED_COLUMNS)
        == OLD_ROWS[1:3]
    )


def test_detail_refresh_upserts_future_dates_and_deletes_nothing(stale, view):
    for _ in range(2):
        assert refresh.refresh_detail(stale, view, START, END, NOW) == 8
    rows = collect_sorted_rows(stale.daily_detail.read(), *COMPARED_COLUMNS)
    assert len(rows) == 10
    assert ("ANA", "2024-01-20", "Ana", "1.00") in rows
    assert [row[:2] for row in rows if row[2] == "Old"] == [
        OLD_ROWS[0][:2],
        OLD_ROWS[3][:2],
    ]


def test_refresh_plans_report_change_counts_and_drift_before_writing(stale, view):
    clamped_range = refresh.clamped_range(START, END, NOW)
    full_range = DateRanges.between(START, END)
    snapshot_plan = snapshots.plan_snapshot_refresh(
        stale.daily_snapshot.read(), view, clamped_range, NOW
    )
    detail_plan = snapshots.plan_detail_refresh(
        stale.daily_detail.read(), view, full_range, NOW
    )

    assert collect_sorted_rows(
        snapshots.count_refresh_changes(snapshot=snapshot_plan, detail=detail_plan)
    ) == [
        ("detail", 4, 6, 2, 2, 0, 8, 10),
        ("snapshot", 4, 4, 1, 1, 2, 5, 6),
    ]
    drift_df = snapshots.detect_drift(snapshot_plan.result(), detail_plan.result())
    assert collect_sorted_rows(drift_df, "username", "work_day", "difference") == [
        ("ANA", "2023-06-01", "only_detail"),
        ("ANA", "2024-01-15", "labels"),
        ("ANA", "2024-01-20", "measures"),
        ("ANA", "2024-01-21", "only_detail"),
        ("BETO", "2024-01-19", "only_detail"),
        ("DINO", "2024-01-15", "only_detail"),
    ]


def test_backfill_adds_worker_rows_without_changing_other_workers(stale, view):
    for _ in range(2):
        refresh.backfill(stale, view.filter("username = 'BETO'"), NOW)
    rows = collect_sorted_rows(stale.daily_snapshot.read(), *COMPARED_COLUMNS)
    assert len(rows) == 9 and [row for row in rows if row[0] != "BETO"] == OLD_ROWS
    weekly_df = stale.weekly_snapshot.read().filter("username = 'BETO'")
    assert collect_sorted_rows(weekly_df, "week_start", "total_moves") == [
        ("2024-01-15", 23),
        ("2024-12-30", 1),
    ]


def test_interrupted_refresh_leaves_snapshot_unchanged(stale, view):
    with stopping_before("daily_snapshot"):
        refresh.refresh_snapshot(stale, view, START, END, NOW)
    assert (
        collect_sorted_rows(stale.daily_snapshot.read(), *COMPARED_COLUMNS) == OLD_ROWS
    )


def test_recalculation_recovers_from_crash_between_writes(stale, view):
    run_with_crashes(
        lambda: refresh.recalculate(stale, view, START, END, NOW), "weekly_snapshot"
    )
    weekly_rows = collect_sorted_rows(
        stale.weekly_snapshot.read(), "username", "week_start", "total_moves"
    )
    assert weekly_rows == [
        ("ANA", "2024-01-15", 24 + 12 + 99),
        ("BETO", "2024-01-15", 22),
    ]


def test_export_overwrites_previous_export(view, tmp_path):
    full_export = refresh.export_detail(view, str(tmp_path))
    assert len(full_export.folders()) == 7

    filtered_export = refresh.export_detail(
        view, str(tmp_path), username="beto", day=START
    )
    assert collect_sorted_rows(full_export.read(), *COMPARED_COLUMNS) == [
        ("BETO", "2024-01-15", "Beto", "18.00")
    ]
    assert filtered_export.folder_of(END) is None
    assert list((tmp_path / "days").glob("day=*")) == [tmp_path / "days/day=2024-01-15"]
    (csv_file,) = Path(filtered_export.folder_of(START)).glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        ",".join(filtered_export.schema.names),
        "BETO,2024-01-15,Beto,,0,1,10.00,7.00,18.00,7.65,2.35",
    ]


def test_export_round_trips_special_characters(spark, tmp_path):
    texts = ["a,b", '"', '""x', " x ", "\t", "\\", '\\"', "#", "Ñ𝒵", "null"]
    texts += ["".join(chars) for chars in product('a", \r\n\x00\ufeff', repeat=3)]
    schema = "username string, work_day date, full_name string, job_role string"
    source_df = make_dataframe(
        spark, schema, [(text, "2024-01-15", text, text) for text in texts]
    )
    exported_df = refresh.export_detail(source_df, str(tmp_path)).read()
    assert collect_sorted_rows(exported_df, *source_df.columns) == collect_sorted_rows(
        source_df
    )
