"""Tests for the statistical models: holdout accuracy, target leakage and exact fits."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from floorstats.operators.behaviour import suggest_roles, cluster_logins
from floorstats.operators.planning import forecast_scans, estimate_move_time_weights
from floorstats.plans.defaults import FORECAST_START
from floorstats.plans.models import queries
from floorstats.sources.inputs import Inputs, combine_scans
from tests.support.duck import run_named_statement
from tests.support.example import scan_rows
from tests.support.tables import make_dataframe, collect_sorted_rows


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_suggested_roles_are_at_least_as_accurate_as_baseline(spark, sample_dir):
    predictions = as_pandas(queries.suggest_worker_roles(spark, sample_dir))
    labelled = predictions.dropna(subset="known_role")
    baseline = np.where(
        labelled["box_scans"] > labelled["dest_scans"], "RECEIVER", "FORKLIFT"
    )
    assert len(labelled) >= 50
    labels = labelled["known_role"]
    assert (labelled["suggested_role"] == labels).mean() >= (baseline == labels).mean()


def test_suggests_known_role_for_every_login_meeting_scan_threshold(spark, data_dir):
    scans = run_named_statement(data_dir, "stored_scans").query("login != ''")
    eligible_logins = pd.crosstab(scans["login"], scans["kind"]).query(
        "box + dest >= 20"
    )
    rows = queries.suggest_worker_roles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        eligible_logins.itertuples(name=None)
    )
    assert {row.suggested_role for row in rows} <= {row.known_role for row in rows} - {
        None
    }
    assert all(0 < row.confidence <= 1 for row in rows)


def test_role_suggestion_has_no_target_leakage(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    suggestions = set()
    for role in ("RECEIVER", "FORKLIFT", "ONE OF A KIND", None):
        role_expr = F.when(F.col("username") == "ANA", role).otherwise(
            F.col("job_role")
        )
        result_df = suggest_roles(
            inputs.scans(), inputs["workers"].withColumn("job_role", role_expr)
        )
        suggestions.update(
            collect_sorted_rows(
                result_df.where("username = 'ANA'"), "suggested_role", "confidence"
            )
        )
    assert len(suggestions) == 1


def test_clustering_has_lower_inertia_than_split_by_kind_and_is_deterministic(
    spark, sample_dir
):
    clustered_df = queries.cluster_work_patterns(spark, sample_dir)
    clusters = as_pandas(clustered_df).set_index("username").sort_index()
    features = clusters.drop(columns="cluster_id")

    scans = (
        run_named_statement(sample_dir, "stored_scans")
        .groupby("login")
        .filter(lambda group: len(group) >= 20)
    )
    hour_buckets = pd.get_dummies(
        pd.cut(scans["moved_at"].dt.hour, [-1, 5, 11, 18, 23])
    )
    expected_features = (
        pd.concat([scans["kind"] == "box", hour_buckets], axis=1)
        .groupby(scans["login"])
        .mean()
    )
    assert list(features.index) == list(expected_features.index)
    assert features.to_numpy() == pytest.approx(expected_features.to_numpy())

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert set(clusters["cluster_id"]) == {0, 1, 2, 3}
    assert compute_inertia(clusters["cluster_id"]) <= 0.9 * compute_inertia(
        clusters["box_share"] >= 0.5
    )
    rerun_df = cluster_logins(Inputs(spark, sample_dir).scans().repartition(5))
    assert (
        dict(collect_sorted_rows(rerun_df, "username", "cluster_id"))
        == clusters["cluster_id"].to_dict()
    )


def make_scans_df(spark, box_rows: list[tuple], dest_rows: list[tuple]):
    rows_by_kind = {"box": box_rows, "dest": dest_rows}
    return combine_scans(
        {
            kind: make_dataframe(spark, f"{kind}_moves", scan_rows(rows))
            for kind, rows in rows_by_kind.items()
        }
    )


@pytest.mark.parametrize("logins", [[], ["ANA"], ["ANA", "BETO"]])
def test_clustering_handles_fewer_distinct_patterns_than_clusters(spark, logins):
    box_rows = [
        (f"L{n}", "A", "B", login, "2025-01-06 08:00")
        for login in logins
        for n in range(20)
    ]
    assert collect_sorted_rows(
        cluster_logins(make_scans_df(spark, box_rows, [])), "cluster_id"
    ) == [(0,)] * len(logins)


@pytest.mark.parametrize(("scale", "weeks"), [("sf0.01", 1000), ("sf0.1", 6)])
def test_forecast_outperforms_mean_baseline_on_holdout(spark, sample_dir, scale, weeks):
    inputs = Inputs(spark, str(Path(sample_dir).with_name(scale)))
    scans_df = inputs.scans().where(
        F.col("moved_at") >= str(FORECAST_START - timedelta(weeks=weeks))
    )
    predictions = as_pandas(forecast_scans(scans_df, FORECAST_START))
    mae = (
        predictions[["forecast", "baseline"]]
        .sub(predictions["actual"], axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast"] <= 0.9 * mae["baseline"]


def test_forecast_covers_all_known_clients_without_lookahead_bias(spark, data_dir):
    scans = run_named_statement(data_dir, "stored_scans").dropna(subset="product_owner")
    volumes = scans.groupby(
        [scans["product_owner"].str.upper(), scans["work_day"].dt.date]
    ).size()

    def get_volume(client: str, day_offset: int) -> int:
        return volumes.get((client, FORECAST_START + timedelta(day_offset)), 0)

    clients = sorted({client for client, day in volumes.index if day < FORECAST_START})
    means = {
        client: sum(get_volume(client, n) for n in range(-28, 0)) / 28
        for client in clients
    }
    rows = collect_sorted_rows(queries.forecast_client_moves(spark, data_dir))
    assert [row[:4] for row in rows] == [
        (
            client,
            str(FORECAST_START + timedelta(n)),
            get_volume(client, n),
            means[client],
        )
        for client in clients
        for n in range(28)
    ]
    assert all(0 <= row[4] < np.inf for row in rows)

    train_df = (
        Inputs(spark, data_dir).scans().where(F.col("moved_at") < str(FORECAST_START))
    )
    train_only_forecast = collect_sorted_rows(forecast_scans(train_df, FORECAST_START))
    assert [row[4] for row in train_only_forecast] == pytest.approx(
        [row[4] for row in rows]
    )


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    start = date(2025, 3, 3)
    days = [start - timedelta(n) for n in range(1, 29)]
    box_rows = [
        (f"L{n}", "A", "B", "ANA", str(day))
        for day in days
        for n in range(day.weekday())
    ]
    scans_df = make_scans_df(spark, box_rows, []).withColumn(
        "product_owner", F.lit("ACME")
    )
    rows = collect_sorted_rows(
        forecast_scans(scans_df, start, days=7), "work_day", "forecast"
    )
    assert [forecast for _, forecast in rows] == pytest.approx(range(7))


def test_forecast_is_not_lowered_by_old_outlier_or_short_history(spark):
    start = date(2025, 3, 3)

    def make_client_scans(client: str, days_ago: list[int], scans_per_day: int):
        days = (start - timedelta(offset) for offset in days_ago)
        box_rows = [
            (f"{client}{n}", "A", "B", "ANA", str(day))
            for day in days
            for n in range(scans_per_day)
        ]
        return make_scans_df(spark, box_rows, []).withColumn(
            "product_owner", F.lit(client)
        )

    scans_df = make_client_scans("OLD", range(1, 60), 20).union(
        make_client_scans("OLD", [3650], 1)
    )
    forecast_df = forecast_scans(
        scans_df.union(make_client_scans("NEW", range(1, 4), 2)), start, days=7
    )
    totals = dict(collect_sorted_rows(forecast_df.groupBy("client").sum("forecast")))
    assert totals == {
        "OLD": pytest.approx(140, rel=0.01),
        "NEW": pytest.approx(14, rel=0.05),
    }


def test_move_time_weights_match_ordinary_least_squares(spark, data_dir):
    valid_scans = run_named_statement(data_dir, "stored_scans").query("is_valid")
    daily = (
        valid_scans.assign(
            box=valid_scans["kind"] == "box",
            slot=valid_scans["moved_at"].dt.floor("5min"),
        )
        .groupby(["login", "work_day"])
        .agg(scans=("box", "size"), box=("box", "sum"), slots=("slot", "nunique"))
        .query("scans <= 500")
    )
    design_matrix = np.column_stack(
        [np.ones(len(daily)), daily["box"], daily["scans"] - daily["box"]]
    )
    active_minutes = 5.0 * daily["slots"].to_numpy()
    weights, (residual_sum_squares,), *_ = np.linalg.lstsq(
        design_matrix, active_minutes
    )

    (fit,) = collect_sorted_rows(queries.fit_move_time_weights(spark, data_dir))
    r_squared = 1 - residual_sum_squares / len(daily) / active_minutes.var()
    assert fit == pytest.approx((len(daily), *weights, r_squared), rel=1e-9)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([], (0, None, None, None, None)),
        ([(1, 0), (2, 0), (3, 0)], (3, None, None, None, None)),
        ([(1, 4), (2, 7), (4, 13), (300, 201)], (3, None, None, None, None)),
        ([(1, 0), (0, 1), (250, 250)], (3, 5.0, 0.0, 0.0, None)),
    ],
    ids=["no days", "one kind", "counts in step", "constant minutes"],
)
def test_degenerate_regression_returns_null_for_undefined_estimates(
    spark, counts, expected
):
    timestamp = "2025-01-06 08:00"
    box_rows, dest_rows = (
        [
            (f"L{n}", "A", "B", str(pair), timestamp)
            for pair in counts
            for n in range(pair[kind_index])
        ]
        for kind_index in (0, 1)
    )
    assert collect_sorted_rows(
        estimate_move_time_weights(make_scans_df(spark, box_rows, dest_rows))
    ) == [expected]
