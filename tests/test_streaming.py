"""Tests for streaming jobs with late data, duplicates and micro-batch replay after a crash."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from floorstats.jobs.initial_load import initial_load, store_roster
from floorstats.operators import lookups
from floorstats.operators.credits import compute_scan_credits
from floorstats.operators.scans import get_counted_scans
from floorstats.sources.inbox import Inbox
from floorstats.sources.inputs import combine_scans
from floorstats.sources.scratch import checkpoint_folder
from floorstats.streaming import ingest, labels, productivity, roster
from floorstats.streaming.runner import replay_scans, read_table_stream
from tests.support.example import export_row, scan_rows
from tests.support.stops import run_with_crashes
from tests.support.tables import make_arrow_table, make_dataframe, collect_sorted_rows


class FileStreamFeeder:
    """Write Parquet files one at a time to the source directories of file streams."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.count = 0

    def stream(self, table: str):
        (self.folder / table).mkdir()
        return read_table_stream(
            self.spark, table, str(self.folder / table), files_per_batch=1
        )

    def scan_stream(self):
        return combine_scans(
            {kind: self.stream(f"{kind}_moves") for kind in ("box", "dest")}
        )

    def add(self, table: str, rows: list) -> None:
        self.count += 1
        pq.write_table(
            make_arrow_table(table, rows), self.folder / table / f"{self.count}.parquet"
        )

    def add_scans(self, kind: str, *scans: tuple) -> None:
        self.add(f"{kind}_moves", scan_rows(list(scans), first_id=100 * self.count))


@pytest.fixture
def deliveries(spark, tmp_path):
    return FileStreamFeeder(spark, tmp_path)


def count_rows_written(state, job) -> dict[str, int]:
    """Run the job on all available input and return the number of rows written per table."""
    files_before = set(Path(state.folder).rglob("*.parquet"))
    job.catch_up()
    row_counts = Counter()
    for file in set(Path(state.folder).rglob("*.parquet")) - files_before:
        row_counts[file.relative_to(state.folder).parts[0]] += pq.read_metadata(
            file
        ).num_rows
    return row_counts


def test_replay_produces_multiple_micro_batches(example, tmp_path):
    batch_sizes = []
    stream_df = replay_scans(example, 3)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == example.scans().count()


def test_export_ingestion_is_idempotent_after_checkpoint_loss(spark, state, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    job = ingest.ingest_exports(state, inbox, files_per_batch=1)
    job.catch_up()
    lines = (
        "L1,,,B,A,2019-01-01 08:00:00,ANA",
        "L2,,,B,,2019-01-01 08:00:00,ANA",
        "footer",
    )
    inbox.hand_in(
        make_dataframe(
            spark, "export_files", [export_row(n, "dest", *lines) for n in (1, 2)]
        )
    )
    run_with_crashes(job.catch_up, "scan_history")
    replace(job, checkpoint=str(tmp_path / "anew")).catch_up()

    assert collect_sorted_rows(state.scan_history.read(), "lpn") == [
        ("L1",),
        ("L2",),
        ("L2",),
    ]
    assert collect_sorted_rows(state.refused_lines.read(), "load_id", "line_no") == [
        (1, 4),
        (2, 4),
    ]


def test_upload_stream_completes_all_steps_despite_crashes(
    spark, state, example, tmp_path
):
    today = date(2024, 1, 25)
    cutoff = date(2024, 1, 17)
    initial_load(state, example, today)
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    lines = "N30,,,B,A,2024-01-15 10:00:00,BETO", "N31,,,B,A,2024-01-22 10:00:00,BETO"
    uploads = export_row(1, "dest", *lines), export_row(
        2, "dest", lines[1].replace("BETO", "flor")
    )
    inbox.hand_in(make_dataframe(spark, "export_files", uploads))
    (tmp_path / "inbox/exports/kind=dest/load_id=3.csv").touch()
    (tmp_path / "inbox/exports/kind=dest/load_id=4.csv").write_text(
        f"header\nX{lines[1]}"
    )
    receipt_template = (
        '{"load_id": %d, "kind": "dest", "loaded_at": "2024-01-23T08:00:00"}'
    )
    (tmp_path / "inbox/receipts/3.json").write_text(receipt_template % 3)
    scratch_dir = Path(urlparse(checkpoint_folder(spark)).path)
    spools_before = set(scratch_dir.glob("spool-*"))

    job = ingest.watch_uploads(state, inbox, state.manual_log.read, today, cutoff)
    run_with_crashes(
        job.catch_up, "daily_snapshot", "workers", "load_log", "scan_history"
    )
    (tmp_path / "inbox/receipts/4.json").write_text(receipt_template % 4)
    job.catch_up()

    load_log_rows = collect_sorted_rows(
        state.load_log.read(), "load_id", "refused", "inserted"
    )
    assert load_log_rows == [(1, 1, 1), (2, 0, 1), (3, 0, 0), (4, 0, 1)]
    assert collect_sorted_rows(state.refused_lines.read(), "lpn", "reject_reason") == [
        ("N30", "expired")
    ]
    assert ("FLOR", "pending") in collect_sorted_rows(
        state.workers.read(), "username", "status"
    )
    weekly_df = state.weekly_snapshot.read().filter("username = 'BETO'")
    assert collect_sorted_rows(weekly_df, "week_start", "dest_moves") == [
        ("2024-01-15", 2),
        ("2024-01-22", 2),
    ]
    assert state.scan_history.read().filter(f"work_day < '{cutoff}'").isEmpty()
    assert set(scratch_dir.glob("spool-*")) == spools_before


def test_late_scan_updates_its_worker_day_and_future_scan_is_deferred(
    state, example, deliveries
):
    store_roster(state, example)
    scans_df = deliveries.scan_stream()
    log_df = example["manual_log"]
    clock = [datetime(2024, 6, 4, 12)]
    job = productivity.refresh_productivity(state, scans_df, log_df, lambda: clock[-1])
    recent_scan = ("L1", "A", "B", "ANA", "2024-06-03 08:00")
    deliveries.add_scans(
        "box", recent_scan, ("L2", "A", "B", "ANA", "2024-06-05 08:00")
    )
    job.catch_up()
    deliveries.add_scans(
        "box", recent_scan, ("L3", "A", "B", "ANA", "2024-01-16 08:00")
    )
    run_with_crashes(job.catch_up, "daily_snapshot", "weekly_snapshot")

    assert collect_sorted_rows(
        state.daily_snapshot.read(), "username", "work_day", "total_moves"
    ) == [
        ("ANA", "2024-01-16", 13),
        ("ANA", "2024-06-03", 1),
    ]
    assert collect_sorted_rows(state.weekly_snapshot.read(), "total_moves") == [
        (1,),
        (13,),
    ]

    deliveries.add_scans("box", recent_scan)
    assert count_rows_written(state, job) == {}
    clock.append(datetime(2024, 6, 5, 12))
    job.catch_up()
    assert collect_sorted_rows(state.weekly_snapshot.read(), "total_moves") == [
        (2,),
        (13,),
    ]


def test_batch_too_large_to_broadcast_refreshes_only_affected_workers(
    state, example, deliveries, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_HASHES", 2)
    store_roster(state, example)
    scans_df = deliveries.scan_stream()
    log_df = example["manual_log"]
    clock = [datetime(2024, 6, 4, 12)]
    job = productivity.refresh_productivity(state, scans_df, log_df, lambda: clock[-1])
    deliveries.add_scans("box", ("L0", "A", "B", "BETO", "2024-06-03 08:00"))
    job.catch_up()
    rows_before = collect_sorted_rows(state.daily_snapshot.read())
    clock.append(datetime(2024, 6, 5, 12))
    deliveries.add_scans(
        "box", *((lpn, "A", "B", "ANA", "2024-06-03 08:00") for lpn in "1223")
    )
    run_with_crashes(job.catch_up, "daily_snapshot")

    snapshot_df = state.daily_snapshot.read()
    assert collect_sorted_rows(snapshot_df, "username", "total_moves") == [
        ("ANA", 3),
        ("BETO", 1),
    ]
    assert collect_sorted_rows(snapshot_df.filter("username = 'BETO'")) == rows_before


def test_dates_in_gregorian_cutover_gap_are_counted(state, example, deliveries):
    store_roster(state, example)
    scans_df = deliveries.scan_stream()
    deliveries.add_scans(
        "box", *(("L1", "A", "B", "ANA", f"1582-10-{day}") for day in (10, 12))
    )
    productivity.refresh_productivity(state, scans_df, example["manual_log"]).catch_up()
    productivity.count_hourly_throughput(state, scans_df).catch_up()
    for table in (state.daily_snapshot, state.weekly_snapshot, state.hourly_throughput):
        assert collect_sorted_rows(table.read(), "box_moves") == [(1,), (1,)]


@pytest.mark.parametrize(
    ("make_job", "expected"),
    [
        (labels.track_positions, {"label_positions": 1}),
        (labels.watch_putaways, {"label_receipts": 1, "putaway_alerts": 1}),
        (roster.detect_pending, {"sightings": 1}),
    ],
)
def test_small_batch_writes_only_affected_rows(state, deliveries, make_job, expected):
    job = make_job(state, deliveries.scan_stream())
    deliveries.add_scans(
        "box", *((f"L{n}", "A", "B", f"U{n}", "2024-06-04") for n in range(5000))
    )
    job.catch_up()
    deliveries.add_scans("box", ("L7", "A", "C", "U7", "2024-06-03"))
    assert count_rows_written(state, job) == expected


def test_worker_edit_merge_recovers_from_crash_at_either_write(
    state, example, deliveries
):
    def make_edit(edit_id: int, day: int, kind: str, username: str) -> dict:
        metadata = {"edit_id": edit_id, "edited_at": f"2024-02-0{day}"}
        return metadata | {"edit_kind": kind, "username": username, "status": "active"}

    store_roster(state, example, datetime(2024, 3, 1))
    job = roster.merge_worker_edits(state, deliveries.stream("worker_edits"))
    initial_edits = [
        make_edit(1, 5, "save", "eva"),
        make_edit(2, 5, "delete", "DINO"),
        make_edit(3, 5, "save", "CARO"),
    ]
    deliveries.add("worker_edits", [*initial_edits, make_edit(4, 5, "save", "ANA")])
    run_with_crashes(job.catch_up, "workers", "applied_worker_edits")
    late_edits = [
        make_edit(5, 1, "save", "EVA"),
        make_edit(6, 1, "save", "DINO"),
        make_edit(7, 1, "delete", "CARO"),
    ]
    deliveries.add("worker_edits", initial_edits + late_edits)
    run_with_crashes(job.catch_up, "applied_worker_edits")

    assert collect_sorted_rows(
        state.workers.read(), "username", "last_edit_id", "created_at"
    ) == [
        ("ANA", 4, "2024-03-01 00:00:00"),
        ("Beto", None, "2024-03-01 00:00:00"),
        ("CARO", 3, "2024-02-05 00:00:00"),
        ("EVA", 1, "2024-02-01 00:00:00"),
    ]


def test_hourly_throughput_deduplicates_scans(state, deliveries):
    job = productivity.count_hourly_throughput(state, deliveries.scan_stream())
    scan = ("L1", "A", "B", "ANA", "2024-09-08 00:30")
    deliveries.add_scans("box", scan)
    job.catch_up()
    deliveries.add_scans("box", scan, ("L1", "A", "B", "ana", "2024-09-08 00:59"))
    deliveries.add_scans("dest", scan, ("L2", "0", "B", "BETO", "2024-09-08 00:10"))
    run_with_crashes(job.catch_up, "hourly_throughput")
    assert collect_sorted_rows(state.hourly_throughput.read()) == [
        ("2024-09-08 00:00:00", 2, 1, 1)
    ]


def test_identical_log_entries_all_count_but_batch_replay_is_idempotent(
    state, example, deliveries
):
    store_roster(state, example)
    scan_credits_df = compute_scan_credits(get_counted_scans(example.scans()))
    job = productivity.recalculate_logged_days(
        state, deliveries.stream("manual_log"), scan_credits_df
    )
    log_entry = ("2024-01-15", "OUT", "ACME", 10, "anita", None)
    deliveries.add("manual_log", [log_entry, log_entry])
    job.catch_up()
    deliveries.add("manual_log", [log_entry])
    run_with_crashes(job.catch_up, "credited_days")
    assert collect_sorted_rows(state.credited_days.read()) == [
        ("ANA", "2024-01-15", 3, 30, 0, 34, "4.44")
    ]


def test_unknown_login_is_registered_once_and_tracked_across_batches(
    state, example, deliveries
):
    store_roster(state, example)
    job = roster.detect_pending(state, deliveries.scan_stream())
    deliveries.add_scans(
        "box",
        *(("L1", "A", "B", username, "2024-06-03") for username in ("flor", "BETO")),
    )
    run_with_crashes(job.catch_up, "workers")
    deliveries.add_scans("dest", ("L1", None, None, "FLOR", "2023-01-01"))
    job.catch_up()

    timestamps = "2023-01-01 00:00:00", "2024-06-03 00:00:00"
    assert collect_sorted_rows(state.sightings.read()) == [
        ("FLOR", True, True, *timestamps)
    ]
    pending_df = state.workers.read().filter("status = 'pending'")
    assert collect_sorted_rows(pending_df, "username") == [("CARO",), ("FLOR",)]


def test_older_scan_does_not_overwrite_newer_position(state, deliveries):
    job = labels.track_positions(state, deliveries.scan_stream())
    deliveries.add_scans(
        "box", *((lpn, "A", "B", "ana", "2024-06-03") for lpn in ("L1", "L2"))
    )
    job.catch_up()
    older_scan = ("L1", "A", "C", "eva", "2024-01-01")
    newer_scan = ("L2", "B", "C", "eva", "2024-09-01")
    deliveries.add_scans("dest", older_scan, newer_scan)
    run_with_crashes(job.catch_up, "label_positions")
    assert collect_sorted_rows(
        state.label_positions.read(), "lpn", "loc", "username", "first_seen_at"
    ) == [
        ("L1", "B", "ANA", "2024-01-01 00:00:00"),
        ("L2", "C", "EVA", "2024-06-03 00:00:00"),
    ]


def test_late_scans_retract_and_raise_putaway_alerts(state, deliveries):
    def make_scan(lpn: str, day_and_time: str) -> tuple:
        return (lpn, "A", "B", "ANA", f"2024-06-{day_and_time}")

    def get_overdue_lpns(day: int) -> list[str]:
        return [
            row.lpn
            for row in labels.overdue_putaways(state, datetime(2024, 6, day)).collect()
        ]

    job = labels.watch_putaways(state, deliveries.scan_stream())
    deliveries.add_scans(
        "box", make_scan("waits", "10 08:00"), make_scan("moved", "10 08:00")
    )
    deliveries.add_scans(
        "dest", make_scan("moved", "10 09:00"), make_scan("early", "10 09:00")
    )
    job.catch_up()
    assert get_overdue_lpns(11) == [] and get_overdue_lpns(12) == ["waits"]

    deliveries.add_scans(
        "box", make_scan("moved", "01 08:00"), make_scan("early", "10 09:00")
    )
    deliveries.add_scans("dest", make_scan("waits", "11 08:00"))
    run_with_crashes(job.catch_up, "putaway_alerts")
    assert get_overdue_lpns(12) == ["moved"]
