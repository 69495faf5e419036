"""Data skew tests: a hot key with a third of the rows must not change results or overload a task."""

import pytest
from pyspark.sql import functions as F

from floorstats.operators import hot_keys
from floorstats.operators.labels import find_location_mismatches
from floorstats.operators.lookups import join_lookup
from floorstats.operators.order_statistics import with_ranks
from floorstats.operators.ranking import leaderboard
from floorstats.plans.catalog import discover_queries
from floorstats.sources.stored import WeeklyTable
from tests.support.duck import STATEMENTS, assert_matches_sql

NUM_ROWS = 60_000
SKEW_AWARE_QUERIES = [
    "back_and_forth_moves",
    "location_dwell_times",
    "log_scan_reconciliation",
    "lpn_trail_breaks",
    "putaway_lead_times",
    "upload_overlap_audit",
    "work_sessions",
    "worker_status_history",
]


@pytest.fixture
def as_if_large(settings):
    """Lower the size thresholds so Spark plans for test data as it would for terabytes."""
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        }
    )


def make_skewed_df(spark, hot_every: int = 3):
    """Return a DataFrame of ``id`` and ``key`` where one in every ``hot_every`` rows has key 0."""
    key = F.expr(f"if(id % {hot_every} = 0, 0, id % 5000)")
    return spark.range(NUM_ROWS, numPartitions=8).withColumn("key", key)


def as_scans(df, seconds_apart: int = 7):
    return df.selectExpr(
        "id AS scan_id",
        "string(key) AS lpn",
        "'box' AS kind",
        "'A' AS from_loc",
        "'B' AS to_loc",
        "string(id) AS username",
        f"timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, 0, {seconds_apart} * id) AS moved_at",
        "timestamp_ntz'2025-02-01' AS loaded_at",
    )


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_results_are_independent_of_hot_key_selection(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(
        hot_keys, "hot_keys", lambda df, key: F.hash(*key, F.lit("any")) > 0
    )
    result_df = discover_queries()[name](spark, awkward_dir)
    assert_matches_sql(
        result_df.dtypes, result_df.collect(), awkward_dir, STATEMENTS[name]
    )


def test_non_skewed_labels_are_shuffled_once(spark):
    mismatches_df = find_location_mismatches(
        as_scans(make_skewed_df(spark, hot_every=NUM_ROWS))
    )
    assert executed_plan(mismatches_df.select("scan_id")).count("Exchange") == 1


@pytest.mark.parametrize("seconds_apart", [7, 0])
def test_hot_label_is_distributed_across_partitions(spark, as_if_large, seconds_apart):
    mismatches_df = find_location_mismatches(
        as_scans(make_skewed_df(spark), seconds_apart)
    )
    partition_sizes = [
        row["count"]
        for row in mismatches_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == NUM_ROWS - 5_000
        and max(partition_sizes) < NUM_ROWS / 10
    )


def test_aggregate_lookup_with_hot_key_uses_skew_join(spark, as_if_large):
    df = make_skewed_df(spark)
    assert "skew=true" in executed_plan(
        join_lookup(df, df.groupBy("key").count(), ["key"])
    )


def test_ranking_with_many_ties_uses_skew_join(spark, as_if_large):
    df = make_skewed_df(spark).withColumn("period", F.lit(1))
    assert "skew=true" in executed_plan(with_ranks(df, ["period"], {"rank": "key"}))


def test_leaderboard_applies_partial_limit_before_shuffle(spark):
    totals_df = make_skewed_df(spark).selectExpr(
        "2025 AS bonus_year",
        "id % 2 AS bonus_month",
        "string(id) AS username",
        "'' AS full_name",
        "key AS total_moves",
    )
    assert "row_number(), 10, Partial" in executed_plan(leaderboard(totals_df))


def test_large_weekly_partition_is_written_by_multiple_tasks(
    spark, as_if_large, tmp_path
):
    table = WeeklyTable(spark, str(tmp_path), "id bigint, day date", ["id"], "day")
    table.append(
        make_skewed_df(spark).withColumn(
            "day", F.expr("date_add('2025-01-06', int(id % 7))")
        )
    )
    assert len(table.read().inputFiles()) > 4 and table.read().count() == NUM_ROWS


def test_partition_count_scales_with_row_count_for_non_skewed_keys(spark, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    df = spark.range(4_000_000).withColumn("key", F.col("id") % 50_000)
    partitioned_df = hot_keys.transform_per_key(df, ["key"], lambda keyed_df: keyed_df)
    partition_sizes = [
        row["count"]
        for row in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000_000 and max(partition_sizes) < 500_000


def test_oversized_key_is_hot_even_with_few_shuffle_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    df = spark.range(4_000_000).withColumn("key", F.expr("if(id % 8 = 0, 0, id)"))
    is_hot = hot_keys.hot_keys(df, ["key"])
    assert is_hot is not None and 500_000 <= df.filter(is_hot).count() < 510_000
