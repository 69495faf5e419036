"""Tests that sketch-based estimates match exact results within their error bounds."""

import math

import pandas as pd

from floorstats.operators.estimates import estimate_frequent_products
from floorstats.plans.models import queries
from tests.support.duck import run_named_statement


def groups(pdf: pd.DataFrame, key_cols: list[str], value_col: str) -> dict[tuple, list]:
    """Map each group key to its values in ascending order, using None for null key parts."""
    return {
        tuple(None if pd.isna(part) else part for part in key): sorted(group[value_col])
        for key, group in pdf.groupby(key_cols, dropna=False)
    }


def is_approx_quantile(
    estimate, values: list, quantile: float, rank_error: float
) -> bool:
    min_rank = max(math.floor((quantile - rank_error) * len(values)), 1)
    return (
        estimate
        in values[min_rank - 1 : math.ceil((quantile + rank_error) * len(values)) + 1]
    )


def test_approx_distinct_lpns_are_within_five_percent(spark, data_dir):
    scans = run_named_statement(data_dir, "complete_scans")
    month = (scans["work_day"] - pd.Timedelta(days=15)).dt.to_period("M").dt.start_time
    scans = scans.assign(
        client=scans["product_owner"].str.upper(),
        period=(month + pd.Timedelta(days=15)).dt.date,
    )
    grouping_sets = pd.concat(
        [
            scans.assign(grain="client_period"),
            scans.assign(grain="client", period=None),
            scans.assign(grain="period", client=None),
        ]
    )
    lpns = groups(grouping_sets, ["grain", "client", "period"], "lpn")

    rows = queries.approx_distinct_lpns(spark, data_dir).collect()
    assert {row[:3]: row.row_count for row in rows} == {
        key: len(lpns[key]) for key in lpns
    }
    for row in rows:
        exact_count = len(set(lpns[row[:3]]))
        assert abs(row.approx_lpns - exact_count) <= max(3, 0.05 * exact_count)


def test_rate_percentiles_are_within_rank_error(spark, data_dir):
    daily = run_named_statement(data_dir, "dated_productivity").query(
        "effective_hours > 0"
    )
    rates = groups(daily, ["bonus_year", "bonus_month", "job_role"], "moves_per_hour")

    rows = queries.approx_rate_percentiles(spark, data_dir).collect()
    assert {row[:3]: row.worker_days for row in rows} == {
        key: len(rates[key]) for key in rates
    }
    for row in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:], strict=True):
            assert is_approx_quantile(float(estimate), rates[row[:3]], quantile, 0.01)


def test_gap_percentiles_are_within_rank_error(spark, data_dir):
    key_cols = ["kind", "login", "work_day"]
    times = run_named_statement(data_dir, "complete_scans")[
        [*key_cols, "moved_at"]
    ].drop_duplicates()
    times = times.sort_values("moved_at").assign(hour=times["moved_at"].dt.hour)
    times["gap"] = (
        times.groupby(key_cols)["moved_at"].diff() / pd.Timedelta(microseconds=1) / 1e6
    )
    gaps = groups(times.dropna(), ["kind", "hour"], "gap")

    rows = queries.approx_scan_gap_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.gaps for row in rows} == {key: len(gaps[key]) for key in gaps}
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert is_approx_quantile(estimate, gaps[row[:2]], quantile, 0.005)


def assert_approx_frequencies(rows: list, exact_counts: pd.Series) -> None:
    total = exact_counts.sum()
    reported_products = {row.product for row in rows}
    assert len(reported_products) == len(rows) > 0
    assert set(exact_counts.index[exact_counts >= 0.005 * total]) <= reported_products
    assert reported_products <= set(exact_counts.index[exact_counts >= 0.004 * total])
    for row in rows:
        assert row.total_scans == total
        assert abs(row.approx_scans - exact_counts[row.product]) <= 0.001 * total


def test_finds_all_frequent_products(spark, data_dir):
    exact_counts = run_named_statement(data_dir, "stored_scans")[
        "product"
    ].value_counts()
    assert_approx_frequencies(
        queries.approx_frequent_products(spark, data_dir).collect(), exact_counts
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    scans_df = spark.range(400_000).selectExpr(
        "id AS scan_id",
        "string(id) AS lpn",
        "'box' AS kind",
        "'A' AS from_loc",
        "'B' AS to_loc",
        "'ANA' AS username",
        "timestamp_ntz'2025-01-01' AS moved_at",
        "timestamp_ntz'2025-01-02' AS loaded_at",
        "if(id % 1000 < 5, '', if(id % 1000 < 8, 'rare', string(id))) AS product",
    )
    exact_counts = (
        scans_df.select("product").toArrow().to_pandas()["product"].value_counts()
    )
    assert_approx_frequencies(
        estimate_frequent_products(scans_df).collect(), exact_counts
    )
