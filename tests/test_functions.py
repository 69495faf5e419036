"""Boundary-value tests for the business rule expressions."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floorstats import RULES, Rules
from floorstats.functions import clock, measures, money, scans
from floorstats.functions.days import DateRanges
from tests.support.tables import make_dataframe, collect_sorted_rows


def evaluate(spark, schema, inputs, *expressions) -> list[tuple]:
    """Evaluate the expressions on each input row and return the results in input order."""
    df = make_dataframe(
        spark, f"n int, {schema}", [(n, *row) for n, row in enumerate(inputs)]
    )
    return [row[1:] for row in collect_sorted_rows(df.select("n", *expressions))]


def test_tiers_use_flat_rates_and_inclusive_upper_bounds(spark):
    cases = {
        -1: ("75", "-75"),
        15_000: ("75", "1125000"),
        15_001: ("85", "1275085"),
        25_000: ("85", "2125000"),
        25_001: ("115", "2875115"),
        30_000: ("115", "3450000"),
        30_001: ("125", "3750125"),
        2**31 - 1: ("125", "268435455875"),
        None: (None, None),
    }
    actual = evaluate(
        spark, "p int", zip(cases), money.pallet_rate("p"), money.bonus_pool("p")
    )
    assert actual == list(cases.values())


def test_rate_rounds_half_away_from_zero_and_is_zero_without_positive_hours(spark):
    cases = {
        (23, "40.00"): "0.58",
        (-23, "40.00"): "-0.58",
        (201, "200.00"): "1.01",
        (10**9, "200000000000.01"): "0.00",
        (5, "0.00"): "0.00",
        (5, "-1.00"): "0.00",
        (5, None): "0.00",
    }
    schema = "total_moves bigint, effective_hours decimal(18,2)"
    assert evaluate(spark, schema, cases, measures.moves_per_hour()) == list(
        zip(cases.values())
    )


def test_valid_move_requires_distinct_locations_and_non_placeholder_origin(spark):
    cases = {
        ("A", "B"): True,
        ("A", "0"): True,
        ("", "B"): True,
        ("a", "A"): True,
        ("00", "B"): True,
        ("0", "B"): False,
        ("A", "A"): False,
        (None, "B"): False,
        ("A", None): False,
    }
    actual = evaluate(
        spark, "from_loc string, to_loc string", cases, scans.is_valid_move()
    )
    assert actual == list(zip(cases.values()))


def test_last_shift_hour_is_inclusive(spark):
    times = zip(["2024-01-15 00:00", "2024-01-15 18:59:59.999999", "2024-01-15 19:00"])
    in_extended_shift = scans.in_shift(replace(RULES, last_shift_hour=19))
    actual = evaluate(
        spark, "moved_at timestamp_ntz", times, scans.in_shift(), in_extended_shift
    )
    assert actual == [(True, True), (True, True), (False, True)]


def test_bonus_period_is_identified_by_start_month(spark):
    cases = {
        "2025-01-15": (2024, 12, "2024-12-16"),
        "2025-01-16": (2025, 1, "2025-01-16"),
        "2024-02-29": (2024, 2, "2024-02-16"),
        "2024-03-15": (2024, 2, "2024-02-16"),
    }
    period_exprs = *clock.bonus_period("day"), clock.period_start("day")
    assert evaluate(spark, "day date", zip(cases), *period_exprs) == list(
        cases.values()
    )


def test_wall_clock_arithmetic_ignores_session_time_zone_dst_gap(spark):
    times = [("2024-09-07 23:30", "2024-09-08 00:30:00.000001")]
    actual = evaluate(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        times,
        clock.micros_between("a", "b"),
        clock.hour_start("b"),
        clock.time_slot("b", 1800) - clock.time_slot("a", 1800),
    )
    assert actual == [(3_600_000_001, "2024-09-08 00:00:00", 2)]


def test_local_today_uses_warehouse_time_zone_with_and_without_dst():
    assert clock.local_today(datetime(2024, 1, 16, 2, 30)) == date(2024, 1, 15)
    assert clock.local_today(datetime(2024, 1, 16, 3, 30, tzinfo=UTC)) == date(
        2024, 1, 16
    )
    assert clock.local_today(datetime(2024, 7, 16, 3, 30, tzinfo=UTC)) == date(
        2024, 7, 15
    )


@pytest.mark.parametrize(
    "change", [{"period_start_day": 29}, {"pallet_tiers": ((2, 1), (1, 1))}]
)
def test_invalid_rules_are_rejected(change):
    with pytest.raises(ValueError):
        Rules(**change)


@settings(database=None, deadline=None)
@given(st.sets(st.dates(date(2024, 12, 1), date(2025, 1, 31))))
def test_date_ranges_match_set_semantics(dates):
    ranges = DateRanges.of(dates)
    cutoff = date(2025, 1, 1)
    weeks = {day.isocalendar()[:2] for day in dates}
    for day in (date(2024, 11, 20) + timedelta(n) for n in range(90)):
        assert (day in ranges) == (day in dates)
        assert (day in ranges.clip(end=cutoff)) == (day in dates and day <= cutoff)
        assert (day in ranges.extended(1)) == (
            day in dates or day - timedelta(1) in dates
        )
        assert (day in ranges.whole_weeks()) == (day.isocalendar()[:2] in weeks)


def test_date_ranges_handle_min_and_max_dates(spark):
    ranges = DateRanges.of([date.min, date.max]).whole_weeks()
    dates = zip(["0001-01-07", "0001-01-08", "9999-12-31"])
    actual = evaluate(
        spark, "day date", dates, ranges.cover("day"), DateRanges().cover("day")
    )
    assert actual == [(True, False), (False, False), (True, False)]
    assert not DateRanges.between(None, date.max) and not DateRanges.between(
        date.max, date.min
    )


def test_date_filter_handles_thousands_of_disjoint_ranges(spark):
    ranges = DateRanges.of(date(1990, 1, 1) + timedelta(3 * n) for n in range(4_000))
    calendar_df = spark.range(20_000).select(
        F.date_from_unix_date(F.col("id")).alias("day")
    )
    assert calendar_df.filter(ranges.cover("day")).count() == 4_000
