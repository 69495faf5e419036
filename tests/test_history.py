"""Tests for appending to and purging the scan history."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from floorstats.jobs import history
from floorstats.operators import keyed, lookups
from floorstats.sources.inputs import Inputs
from floorstats.sources.state import State
from tests.support.duck import run_named_statement
from tests.support.stops import run_with_crashes
from tests.support.tables import collect_sorted_rows
from tests.support.traffic import measure_shuffle


@pytest.mark.parametrize("broadcast_limit", [0, lookups.BROADCAST_HASHES])
def test_history_is_independent_of_batch_boundaries_and_replays(
    spark, state, awkward_dir, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookups, "BROADCAST_HASHES", broadcast_limit)
    scans_df = Inputs(spark, awkward_dir).scans()
    is_early = F.col("loaded_at") < "2025-03-05"
    for batch_filter in (is_early, ~is_early, is_early):
        history.load_scans(state, scans_df.filter(batch_filter))

    expected = run_named_statement(awkward_dir, "stored_scans")
    actual = collect_sorted_rows(state.scan_history.read(), "kind", "scan_id")
    assert actual == sorted(zip(expected["kind"], expected["scan_id"]))
    incomplete_count = scans_df.count() - len(
        run_named_statement(awkward_dir, "complete_scans")
    )
    assert (
        state.refused_scans.read().dropna(subset="reject_reason").count()
        == incomplete_count
        > 0
    )


def test_purge_rewrites_only_cutoff_partition_and_is_idempotent(state, example):
    table = state.scan_history
    history.load_scans(state, example.scans())
    unaffected_dirs = table.folders(["2024-12-30"])
    history.purge_history(state, None)
    assert table.read().count() == 21 and history.purged_before(state) is None

    run_with_crashes(
        lambda: history.purge_history(state, date(2024, 1, 20)), "scan_history"
    )
    assert collect_sorted_rows(table.read(), "lpn") == [("N10",), ("N11",), ("N25",)]
    assert table.folders(["2024-12-30"]) == unaffected_dirs

    dirs_after_purge = table.folders()
    for cutoff in (date(2024, 1, 20), date(2024, 1, 1)):
        history.purge_history(state, cutoff)
    assert table.folders() == dirs_after_purge and history.purged_before(state) == date(
        2024, 1, 20
    )


def test_purged_scans_are_deleted_from_disk_and_rejected_on_reload(
    spark, tmp_path, example
):
    state = State(spark, tmp_path, grace=timedelta(0))
    history.load_scans(state, example.scans())
    history.purge_history(state, date(2024, 1, 20))
    history.load_scans(state, example.scans())

    files = Path(state.scan_history.path).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 3
    assert collect_sorted_rows(
        state.refused_scans.read().groupBy("reject_reason").count()
    ) == [("expired", 19)]


def generate_scans(spark, num_rows: int, move: str = "id"):
    """Generate synthetic scans one minute apart; rows with equal ``move`` values are duplicates."""
    return spark.range(num_rows).selectExpr(
        "id AS scan_id",
        f"string({move}) AS lpn",
        "'box' AS kind",
        "'A' AS from_loc",
        "'B' AS to_loc",
        "'ANA' AS username",
        f"timestamp_ntz'2025-01-06' + make_dt_interval(0, 0, int({move})) AS moved_at",
        "1L AS load_id",
        "timestamp_ntz'2025-04-01' AS loaded_at",
    )


def test_append_shuffles_once_and_writes_few_files(spark, state, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    history.append_scans(state, generate_scans(spark, 40_000))

    assert [plan.count("Exchange") for plan in plans] == [1]
    history_df = state.scan_history.read()
    partitions = state.scan_history.partitions()
    assert (
        history_df.count() == 40_000
        and len(partitions) == 4
        and len(history_df.inputFiles()) < 8
    )


def test_append_keeps_first_record_of_heavily_duplicated_scan(spark, state):
    scans_df = generate_scans(spark, 30_000, move="least(id, 100)")
    for _ in range(2):
        history.append_scans(state, scans_df)
        assert collect_sorted_rows(state.scan_history.read(), "scan_id") == list(
            zip(range(101))
        )


def test_duplicate_lookup_prunes_most_stored_scans_above_broadcast_limit(
    spark, state, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_HASHES", 250)
    scans_df = generate_scans(spark, 20_000)
    history.append_scans(state, scans_df)
    _, candidates_df = history.find_duplicate_candidates(
        state.scan_history, scans_df.filter("scan_id % 20 = 0")
    )

    candidate_ids = {
        scan_id for (scan_id,) in collect_sorted_rows(candidates_df, "scan_id")
    }
    assert candidate_ids >= set(range(0, 20_000, 20)) and len(candidate_ids) < 1_500


def test_history_uses_zstd_compression(spark, state):
    history.append_scans(state, generate_scans(spark, 100))
    files = Path(state.scan_history.path).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_large_batch_shuffles_mostly_hashes(spark, state):
    scans_df = generate_scans(spark, 420_000, move="id % 410000").withColumn(
        "product", F.sha1("lpn")
    )
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    shuffle_metrics = measure_shuffle(
        spark, lambda: history.append_scans(state, scans_df.coalesce(4))
    )

    assert collect_sorted_rows(
        state.scan_history.read().agg(F.count("*"), F.max("scan_id"))
    ) == [(410_000, 409_999)]
    assert 0 < shuffle_metrics.size < 15 * 420_000
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


def test_purge_does_not_shuffle_retained_scans(spark, state):
    history.append_scans(state, generate_scans(spark, 3_000))
    assert (
        measure_shuffle(
            spark, lambda: history.purge_history(state, date(2025, 1, 7))
        ).rows
        == 0
    )
    assert collect_sorted_rows(state.scan_history.read(), "scan_id") == list(
        zip(range(24 * 60, 3_000))
    )


def test_large_incremental_batch_skips_existing_scans_without_shuffling_new_rows(
    spark, state
):
    scans_df = generate_scans(spark, 440_000, move="least(id, 420000)").coalesce(4)
    scans_df = scans_df.withColumn("product", F.sha1("lpn"))
    history.load_scans(state, scans_df.filter("scan_id < 10000"))
    shuffle_metrics = measure_shuffle(
        spark, lambda: history.load_scans(state, scans_df.filter("scan_id > 5000"))
    )

    stats_df = state.scan_history.read().agg(
        F.count("*"), F.countDistinct("lpn"), F.max("scan_id")
    )
    assert collect_sorted_rows(stats_df) == [(420_001, 420_001, 420_000)]
    assert 0 < shuffle_metrics.size < 25 * 435_000


@pytest.mark.parametrize(
    ("hash_bits", "broadcast_limit"), [(40, 2_000), (8, 2_000), (40, 0)]
)
def test_deduplication_without_full_shuffle_handles_hash_collisions(
    spark, state, awkward_dir, monkeypatch, hash_bits, broadcast_limit
):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 0)
    monkeypatch.setattr(history, "_LEAST_ROWS_PER_FILE", 0)
    monkeypatch.setattr(keyed, "_HASH_BITS", hash_bits)
    monkeypatch.setattr(lookups, "BROADCAST_HASHES", broadcast_limit)
    scans_df = Inputs(spark, awkward_dir).scans()
    for batch_df in (scans_df.filter("loaded_at < '2025-03-05'"), scans_df):
        history.append_scans(state, batch_df)

    expected = run_named_statement(awkward_dir, "stored_scans")
    actual = collect_sorted_rows(state.scan_history.read(), "kind", "scan_id")
    assert actual == sorted(zip(expected["kind"], expected["scan_id"]))


def test_most_unique_scans_bypass_shuffle_despite_many_duplicates(
    spark, state, monkeypatch
):
    input_counts = []
    original_deduplicate = keyed.first_per_key_in_ranges

    def deduplicate_spy(df, key, order):
        input_counts.append(df.count())
        return original_deduplicate(df, key, order)

    monkeypatch.setattr(keyed, "first_per_key_in_ranges", deduplicate_spy)
    monkeypatch.setattr(history, "ROWS_PER_TASK", 0)
    monkeypatch.setattr(lookups, "BROADCAST_HASHES", 500)
    history.load_scans(
        state, generate_scans(spark, 58_000, move="id % 50000").coalesce(1)
    )

    assert collect_sorted_rows(state.scan_history.read(), "scan_id") == list(
        zip(range(50_000))
    )
    duplicate_count, unique_count = 2 * 8_000, 42_000
    assert duplicate_count <= sum(input_counts) < duplicate_count + 0.015 * unique_count
