"""Tests for stored tables, scratch space and extracts."""

from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock, call
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from floorstats.functions.days import DateRanges
from floorstats.sources import stored
from floorstats.sources.extracts import apply_defaults, read_extracts
from floorstats.sources.folder import Folder
from floorstats.sources.scratch import checkpoint_folder, spool, temporary_spools
from floorstats.sources.stored import StoredTable, SummaryTable, WeeklyTable
from tests.support.stops import stopping_before
from tests.support.tables import make_dataframe, collect_sorted_rows
from tests.support.traffic import measure_shuffle

SCHEMA = "id int, day date, amount int"
ROWS = [
    (1, "2025-01-06", 10),
    (2, "2025-01-07", 20),
    (3, "2025-01-14", 30),
    (4, "2025-01-21", 40),
]


@pytest.fixture
def table(spark, tmp_path):
    weekly_table = WeeklyTable(spark, str(tmp_path / "amounts"), SCHEMA, ["id"], "day")
    assert collect_sorted_rows(weekly_table.read()) == []
    weekly_table.append(make_dataframe(spark, SCHEMA, ROWS))
    return weekly_table


def test_merge_moves_row_between_partitions_without_rewriting_others(spark, table):
    before_df = table.read()
    last_week_paths = table.folders(["2025-01-20"])
    updates_df = make_dataframe(spark, SCHEMA, [(3, "2025-01-08", None)])
    table.merge(updates_df, updates_df)

    assert collect_sorted_rows(table.read()) == [
        *ROWS[:2],
        (3, "2025-01-08", None),
        ROWS[3],
    ]
    assert table.partitions() == ["2025-01-06", "2025-01-20"]
    assert table.folders(["2025-01-20"]) == last_week_paths
    assert collect_sorted_rows(before_df) == ROWS


def test_merge_does_not_join_unaffected_days_in_partition(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    weekly_table = WeeklyTable(spark, str(tmp_path), SCHEMA, ["id", "day"], "day")
    day_expr = "date_add(DATE'2025-01-06', int(id % 7)) AS day"
    df = spark.range(700).selectExpr("int(id) AS id", day_expr, "1 AS amount")
    weekly_table.append(df)
    updates_df = df.filter("id = 7").withColumn("amount", F.lit(2))
    shuffle_metrics = measure_shuffle(
        spark, lambda: weekly_table.merge(updates_df, df.filter("id IN (0, 7)"))
    )

    assert collect_sorted_rows(weekly_table.read()) == collect_sorted_rows(
        df.filter("id NOT IN (0, 7)").union(updates_df)
    )
    assert 0 < shuffle_metrics.rows < 900


def test_read_days_prunes_partitions(table):
    df = table.read_days(DateRanges.between(date(2025, 1, 7), date(2025, 1, 12)))
    assert collect_sorted_rows(df) == [ROWS[1]]
    assert len(df.inputFiles()) == 1


def test_replace_days_preserves_other_days_in_partition(spark, table):
    table.replace_days(
        make_dataframe(spark, SCHEMA),
        DateRanges.between(date(2025, 1, 7), date(2025, 1, 14)),
    )
    assert collect_sorted_rows(table.read()) == [ROWS[0], ROWS[3]]


def test_insert_missing_skips_existing_keys_and_reinserts_deleted_keys(spark, table):
    table.delete(make_dataframe(spark, "id int", [(2,), (99,)]))
    table.insert_missing(
        make_dataframe(spark, SCHEMA, [(1, "2025-02-01", 0), (2, "2025-02-01", 0)])
    )
    assert collect_sorted_rows(table.read()) == [
        ROWS[0],
        (2, "2025-02-01", 0),
        *ROWS[2:],
    ]


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(table.read().withColumn("amount", F.expr("amount DIV (id - 4)")))
    assert collect_sorted_rows(table.read()) == ROWS


def test_compaction_preserves_rows_and_reports_superseded_paths(spark, table):
    with stopping_before("amounts"):
        table.append(make_dataframe(spark, SCHEMA, [(9, "2025-03-03", 0)]))
    table.append(make_dataframe(spark, SCHEMA, [(5, "2025-01-08", 50)]))
    table.compact(most_folders=1)

    assert collect_sorted_rows(table.read()) == [*ROWS, (5, "2025-01-08", 50)]
    assert len(table.folders()) == 3
    superseded_paths = table.superseded_paths()
    assert not set(superseded_paths) & set(table.folders())
    assert sorted(Path(path).name for path in superseded_paths) == [
        "000000000001.json",
        "000000000002.json",
        "part=2025-01-06",
        "part=2025-01-06",
        "part=2025-03-03",
    ]


def test_noop_writes_create_no_commits_or_files(spark, table):
    paths_before = sorted(Path(table.path).rglob("*"))
    table.append(make_dataframe(spark, SCHEMA))
    table.insert_missing(make_dataframe(spark, SCHEMA, ROWS))
    table.set_properties({"unset": ""})
    assert sorted(Path(table.path).rglob("*")) == paths_before


def test_file_count_stays_low_after_many_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "TIER_SIZE", 3)
    id_table = StoredTable(
        spark, str(tmp_path), "id bigint", ["id"], grace=timedelta(0)
    )
    for commit in range(600):
        id_table.set_properties({"commit": str(commit)})
        if commit % 20 == 0:
            id_table.append(spark.range(commit, commit + 1, numPartitions=1))

    assert collect_sorted_rows(id_table.read()) == list(zip(range(0, 600, 20)))
    assert (
        id_table.properties() == {"commit": "599"} and id_table.superseded_paths() == []
    )
    assert len(list(tmp_path.glob("data/*"))) == len(id_table.folders()) == 2


def test_cleanup_only_removes_files_written_by_current_run(spark, table):
    unmanaged_file = Path(table.path, "data", "notes", "mine.txt")
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("not the library's")
    previous_run_paths = table.folders()
    reopened_table = WeeklyTable(
        spark, table.path, SCHEMA, ["id"], "day", grace=timedelta(0)
    )
    reopened_table.replace(make_dataframe(spark, SCHEMA, ROWS[:1]))
    (current_run_path,) = reopened_table.folders()
    reopened_table.replace(make_dataframe(spark, SCHEMA, ROWS[1:2]))

    assert not Path(current_run_path).exists()
    assert all(Path(path).exists() for path in (unmanaged_file, *previous_run_paths))
    assert set(previous_run_paths) <= set(reopened_table.superseded_paths())


def test_summary_table_aggregates_on_read_and_on_compaction(spark, tmp_path):
    agg_exprs = [F.max("amount").alias("amount")]
    summary_table = SummaryTable(
        spark, str(tmp_path), "id bigint, amount bigint", "id", agg_exprs, buckets=4
    )
    for factor in (1, 3, 2):
        summary_table.append(spark.range(40).withColumn("amount", F.col("id") * factor))
    single_key_df = summary_table.read_keys(spark.range(7, 8))
    assert (
        collect_sorted_rows(single_key_df) == [(7, 21)]
        and len(single_key_df.inputFiles()) == 3
    )
    summary_table.compact()
    on_disk_df = spark.read.parquet(*summary_table.folders())
    assert (
        collect_sorted_rows(summary_table.read())
        == collect_sorted_rows(on_disk_df)
        == [(n, 3 * n) for n in range(40)]
    )


def test_only_temporary_spools_are_deleted_on_exit(spark):
    persistent_files = spool(spark.range(1)).inputFiles()
    with temporary_spools():
        temporary_files = spool(spark.range(1)).inputFiles()
    assert Path(urlparse(persistent_files[0]).path).exists()
    assert not Path(urlparse(temporary_files[0]).path).exists()


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("versions/1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("versions/1.json", "second")
    assert folder.read_text("versions/1.json") == "first"


def test_state_tables_are_registered_as_sql_views(spark, state, example):
    state.workers.replace(example["workers"])
    state.register_views()
    count_query = "SELECT (SELECT count(*) FROM workers), (SELECT count(*) FROM refused_note_edits)"
    assert collect_sorted_rows(spark.sql(count_query)) == [(4, 0)]


def mock_session(
    master: str, configured_dir: str | None, current_dir: str | None = None
) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = current_dir
    session.conf.get.return_value = configured_dir
    return session


@pytest.mark.parametrize(
    ("folder_in_use", "switches"),
    [(None, True), ("file:/elsewhere/1", True), ("hdfs://namenode/shared/1", False)],
)
def test_cluster_uses_configured_shared_checkpoint_dir(folder_in_use, switches):
    session = mock_session("yarn", "hdfs:///shared", folder_in_use)
    checkpoint_folder(session)
    assert (
        session.sparkContext.setCheckpointDir.mock_calls
        == [call("hdfs:///shared")] * switches
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(mock_session(master, None))


def test_missing_columns_get_defaults_and_nulls_are_preserved(spark, tmp_path):
    paths = {"old": str(tmp_path / "old"), "new": str(tmp_path / "new")}
    make_dataframe(spark, "USERNAME string", [("ANA",)]).write.parquet(paths["old"])
    make_dataframe(
        spark, "workers", [{"username": "BETO", "status": "pending"}]
    ).write.parquet(paths["new"])
    assert collect_sorted_rows(read_extracts(spark, "workers", paths)) == [
        ("ANA", None, None, None, None, "1.00", True, "active", "old"),
        ("BETO", None, None, None, None, None, None, "pending", "new"),
    ]


def test_missing_created_at_column_defaults_to_load_time(spark):
    source_df = make_dataframe(
        spark, "username string, created_at timestamp_ntz", [("ANA", None)]
    )
    for extract_df, expected in (
        (source_df, None),
        (source_df.drop("created_at"), "2025-01-06 00:00:00"),
    ):
        loaded_df = apply_defaults(extract_df, "workers", datetime(2025, 1, 6))
        assert collect_sorted_rows(loaded_df, "created_at") == [(expected,)]


def test_single_task_appends_to_more_partitions_than_open_file_limit(spark, tmp_path):
    weekly_table = WeeklyTable(spark, str(tmp_path), SCHEMA, ["id"], "day")
    day_expr = "date_add(DATE'2025-01-06', int(id % 70 * 7)) AS day"
    df = spark.range(210, numPartitions=1).selectExpr(
        "int(id) AS id", day_expr, "1 AS amount"
    )
    weekly_table.append(df, rebalance=False)
    assert collect_sorted_rows(weekly_table.read()) == collect_sorted_rows(df)
    assert len(weekly_table.partitions()) == weekly_table.files_for(df) == 70
