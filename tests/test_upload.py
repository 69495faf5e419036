"""End-to-end tests for the upload job."""

from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from floorstats.jobs.initial_load import initial_load
from floorstats.jobs.upload import append_uploads, run_upload
from floorstats.plans.ingest.queries import record_load_log
from floorstats.sources.inbox import Inbox
from tests.support.duck import STATEMENTS, connection
from tests.support.example import export_row
from tests.support.stops import run_with_crashes
from tests.support.tables import make_dataframe, collect_sorted_rows

TODAY = date(2024, 1, 25)
CUTOFF = date(2024, 1, 17)
UPLOADS = [
    export_row(
        1,
        "dest",
        "N21,,,B,A,2024-01-19 09:00:00,BETO",  # already in scan history
        "N30,,,B,A,2024-01-15 10:00:00,BETO",  # late-arriving, purged in the same run
        "N31,,,B,A,2024-01-22 10:00:00,BETO",
        "N32,,,B,,2024-01-22 10:00:00,flor",  # missing origin and a new username
        "N33,,,B,A,2024-01-26 10:00:00,BETO",  # future-dated
        "footer",
    ),
    export_row(
        2,
        "dest",
        "N31,,,B,A,2024-01-22 10:00:00,BETO",  # duplicate of a row in the first upload
        "N32,,,B,,2024-01-22 10:00:00,flor",  # rows without an origin are never deduplicated
    ),
    export_row(3, "box"),
]


@pytest.fixture
def upload(spark, state, example, tmp_path):
    """Seed the state and inbox; return a function that submits extra files and runs the job."""
    initial_load(state, example, through=date(2024, 1, 21))
    inbox = Inbox(spark, str(tmp_path / "inbox"))

    def submit_and_run(*uploads):
        if uploads:
            inbox.hand_in(make_dataframe(spark, "export_files", uploads))
        return run_upload(
            spark, inbox.folder, state.folder, example["manual_log"], TODAY, CUTOFF
        )

    inbox.hand_in(make_dataframe(spark, "export_files", UPLOADS))
    return submit_and_run


def test_upload_recovers_from_crash_before_each_step_without_loss_or_duplicates(
    state, upload
):
    steps = [
        "refused_lines",
        "scan_history",
        "daily_snapshot",
        "weekly_snapshot",
        "workers",
    ]
    audit_rows = collect_sorted_rows(
        run_with_crashes(upload, *steps, "load_log", "scan_history")
    )

    assert audit_rows == [
        ("2024-01-15", 2, 4, 2, 43, 0, 0),
        ("2024-01-16", 2, 0, 0, 16, 0, 0),
        ("2024-01-17", 1, 0, 0, 0, 0, 0),
        ("2024-01-19", 1, 0, 1, 1, 1, 0),
        ("2024-01-20", 1, 1, 0, 1, 1, 0),
        ("2024-01-21", 1, 1, 0, 1, 1, 0),
        ("2024-01-22", 1, 0, 1, 1, 3, 3),
        ("2024-01-26", 0, 0, 0, 0, 1, 1),
        ("2024-12-30", 0, 0, 0, 0, 1, 0),
    ]
    assert collect_sorted_rows(upload()) == audit_rows
    outcome_columns = (
        "load_id",
        "row_count",
        "refused",
        "duplicates",
        "inserted",
        "first_day",
    )
    assert collect_sorted_rows(state.load_log.read(), *outcome_columns) == [
        (1, 6, 1, 1, 4, "2024-01-15"),
        (2, 2, 0, 1, 1, "2024-01-22"),
        (3, 0, 0, 0, 0, None),
    ]
    assert collect_sorted_rows(
        state.refused_lines.read(), "load_id", "line_no", "text"
    ) == [(1, 7, "footer")]
    assert collect_sorted_rows(
        state.weekly_snapshot.read(), "username", "week_start", "total_moves"
    ) == [
        ("ANA", "2024-01-15", 38),
        ("BETO", "2024-01-15", 24),
        ("BETO", "2024-01-22", 1),
    ]
    pending = collect_sorted_rows(
        state.workers.read().filter("status = 'pending'"), "username"
    )
    assert pending == [("ANITA",), ("CARO",), ("FLOR",), ("NUEVO",), ("OTRO",)]


def test_later_upload_preserves_snapshots_of_purged_days_but_drops_inactive_worker(
    state, upload
):
    upload()
    updated_status = F.when(F.col("username") == "ANA", "inactive").otherwise(
        F.col("status")
    )
    state.workers.replace(state.workers.read().withColumn("status", updated_status))
    lines = "N40,,,B,A,2024-01-15 11:00:00,BETO", "N41,,,B,A,2024-01-19 11:00:00,BETO"
    audit_df = upload(export_row(4, "dest", *lines))

    assert collect_sorted_rows(
        audit_df.filter("added_scans > 0"), "work_day", "added_scans"
    ) == [("2024-01-19", 1)]
    rejected_df = state.refused_lines.read().filter("load_id = 4")
    assert collect_sorted_rows(rejected_df, "line_no", "lpn", "reject_reason") == [
        (2, "N40", "expired")
    ]
    load_log_df = state.load_log.read().filter("load_id = 4")
    assert collect_sorted_rows(load_log_df, "refused", "inserted", "first_day") == [
        (1, 1, "2024-01-19")
    ]
    assert collect_sorted_rows(
        state.daily_snapshot.read(), "username", "work_day", "dest_moves"
    ) == [
        ("BETO", "2024-01-15", 2),
        ("BETO", "2024-01-16", 0),
        ("BETO", "2024-01-17", 0),
        ("BETO", "2024-01-19", 2),
        ("BETO", "2024-01-22", 1),
    ]
    assert state.weekly_snapshot.read().filter("username = 'ANA'").isEmpty()
    assert state.scan_history.read().filter(F.col("work_day") < CUTOFF).isEmpty()


def test_misnamed_file_and_malformed_receipts_do_not_block_upload(
    state, upload, tmp_path
):
    # Synthetic inputs: a valid export with no load ID in its filename, and malformed receipts.
    (tmp_path / "inbox/exports/kind=dest/week3.csv").write_text(UPLOADS[1]["csv_text"])
    (tmp_path / "inbox/receipts/bad.json").write_text(
        '{"load_id": 9, "ki\n\n{"load_id": "x"}'
    )
    upload()
    upload()

    rejected_df = state.refused_files.read().withColumn(
        "name", F.substring_index("file_path", "/", -1)
    )
    assert collect_sorted_rows(rejected_df, "name", "reject_reason") == [
        ("bad.json", "bad_receipt"),
        ("bad.json", "bad_receipt"),
        ("week3.csv", "no_load_id"),
    ]
    assert collect_sorted_rows(state.load_log.read(), "load_id") == [(1,), (2,), (3,)]


def test_load_log_accounts_for_every_line(spark, data_dir):
    log_rows = record_load_log(spark, data_dir).collect()
    expected = connection(data_dir).sql(STATEMENTS["load_outcomes"]).fetchall()
    assert sorted(row[:-1] for row in log_rows) == sorted(expected)
    assert all(row.duration_ms >= 0 for row in log_rows)


def test_parsed_lines_are_staged_with_zstd_compression(spark, state, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    inbox.hand_in(make_dataframe(spark, "export_files", UPLOADS))
    lines_df = append_uploads(state, inbox).lines
    file_metadata = [
        pq.read_metadata(urlparse(uri).path) for uri in lines_df.inputFiles()
    ]
    assert {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"ZSTD"}
    assert lines_df.count() == 8
