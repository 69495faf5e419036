"""Tests for daily and weekly productivity against the hand-calculated example dataset."""

from dataclasses import replace

from pyspark.sql import functions as F

from floorstats import RULES
from floorstats.operators.productivity import (
    daily_productivity,
    compute_weekly_productivity,
)
from floorstats.plans.productivity import queries
from floorstats.plans.starting_points import build_daily_view, get_productivity_inputs
from tests.support.tables import make_dataframe, collect_sorted_rows

PRODUCTIVITY_COLUMNS = (
    "username",
    "work_day",
    "iso_week",
    "box_moves",
    "dest_moves",
    "pallets_out",
    "pallets_in",
    "total_moves",
    "effective_hours",
    "moves_per_hour",
)


def test_daily_metrics_apply_all_business_rules(example):
    assert collect_sorted_rows(build_daily_view(example), *PRODUCTIVITY_COLUMNS) == [
        ("ANA", "2024-01-15", 3, 4, 0, 20, 0, 24, "7.65", "3.14"),
        ("ANA", "2024-01-16", 3, 0, 0, 12, 0, 12, "7.65", "1.57"),
        ("ANA", "2024-01-20", 3, 1, 0, 0, 0, 1, "0.00", "0.00"),
        ("ANA", "2024-01-21", 3, 1, 0, 0, 0, 1, None, "0.00"),
        ("BETO", "2024-01-15", 3, 0, 1, 10, 7, 18, "7.65", "2.35"),
        ("BETO", "2024-01-16", 3, 0, 0, 4, 0, 4, "7.65", "0.52"),
        ("BETO", "2024-01-17", 3, 0, 0, 0, 0, 0, "7.65", "0.00"),
        ("BETO", "2024-01-19", 3, 0, 1, 0, 0, 1, "7.23", "0.14"),
        ("BETO", "2024-12-30", 1, 0, 1, 0, 0, 1, "7.65", "0.13"),
    ]


def test_aliases_differing_only_in_case_each_add_credit(spark, example):
    aliases_df = example["worker_aliases"].union(
        make_dataframe(spark, "worker_aliases", [("ANITA", "ANA")])
    )
    daily_df = build_daily_view(example, aliases=aliases_df).filter(
        "username = 'ANA' AND pallets_out > 0"
    )
    assert collect_sorted_rows(daily_df, "work_day", "pallets_out") == [
        ("2024-01-15", 30),
        ("2024-01-16", 18),
    ]


def test_log_entry_with_null_date_produces_zero_metrics(spark, example):
    log_df = make_dataframe(
        spark, "manual_log", [(None, "IN", "ACME", 5, None, "BETO")]
    )
    null_date_df = build_daily_view(example, log=log_df).filter("work_day IS NULL")
    assert collect_sorted_rows(null_date_df, *PRODUCTIVITY_COLUMNS) == [
        ("BETO", None, None, 0, 0, 0, 0, 0, None, "0.00")
    ]


def test_daily_productivity_supports_custom_rules(example):
    rules = replace(
        RULES, special_client="ACME", special_client_factor=3, last_shift_hour=23
    )
    daily_df = daily_productivity(**get_productivity_inputs(example), rules=rules)
    monday_df = daily_df.filter("work_day = '2024-01-15'").select(
        "username", "box_moves", "pallets_out"
    )
    assert collect_sorted_rows(monday_df) == [("ANA", 5, 35), ("BETO", 0, 30)]


def test_weekly_productivity_uses_ratio_of_sums_and_iso_year(example):
    weekly_df = compute_weekly_productivity(build_daily_view(example))
    metric_columns = "total_moves", "effective_hours", "moves_per_hour"
    assert collect_sorted_rows(
        weekly_df, "username", "week_start", "iso_year", *metric_columns
    ) == [
        ("ANA", "2024-01-15", 2024, 38, "15.30", "2.48"),
        ("BETO", "2024-01-15", 2024, 23, "30.18", "0.76"),
        ("BETO", "2024-12-30", 2025, 1, "7.65", "0.13"),
    ]


def test_daily_productivity_registers_sql_view(spark, example):
    queries.daily_productivity(spark, example.folder)
    assert collect_sorted_rows(
        spark.sql("SELECT sum(total_moves) FROM daily_productivity")
    ) == [(62,)]


def test_plan_scans_each_table_once_with_column_pruning_and_pushdown(example, capsys):
    build_daily_view(example).filter(F.col("work_day") == "2024-01-15").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert len(read_schemas) == 6
    assert not any(
        column in "".join(read_schemas)
        for column in ("product", "loaded_at", "scan_id")
    )
    assert "GreaterThanOrEqual(moved_at,2024-01-15T00:00)" in plan
    assert "EqualTo(work_day,2024-01-15)" in plan
    assert not any(
        "upper(" in line for line in plan.splitlines() if "hour(moved_at" in line
    )
