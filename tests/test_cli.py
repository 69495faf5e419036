"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from floorstats.cli import main
from floorstats.sources.state import State
from tests.support.example import example_tables
from tests.support.tables import make_dataframe, collect_sorted_rows, write_inputs

INBOX_FILES = {
    "exports/kind=box/load_id=5.csv": "header\r\nL1,,,B,A,2024-01-22 08:00:00,FLOR,",
    "receipts/5.json": '{"load_id": 5, "kind": "box", "loaded_at": "2024-01-23T08:00:00"}',
}


@pytest.fixture
def inbox(tmp_path) -> Path:
    inbox_dir = tmp_path / "in box"
    for name, text in INBOX_FILES.items():
        (inbox_dir / name).parent.mkdir(parents=True)
        (inbox_dir / name).write_text(text)
    return inbox_dir


def test_pipeline_runs_from_initial_load_to_bonus_close(spark, tmp_path, inbox, capsys):
    accept_edit = {
        "edit_id": 1,
        "edited_at": "2024-01-24",
        "edit_kind": "accept",
        "username": "flor",
    }
    edits = [accept_edit | {"full_name": "Flor", "job_role": "RECEIVER"}]
    data_args = [
        "--data",
        write_inputs(tmp_path / "data", **example_tables(), worker_edits=edits),
    ]
    state_args = ["--state", str(tmp_path / "state")]

    main(["init", *data_args, *state_args, "--today", "2024-01-21"])
    main(
        [
            "upload",
            *data_args,
            *state_args,
            "--inbox",
            str(inbox),
            "--purge-before",
            "2024-01-16",
        ]
    )
    main(["edit", *data_args, *state_args])
    capsys.readouterr()
    main(
        [
            "recalculate",
            *data_args,
            *state_args,
            "--start",
            "2024-01-01",
            "--end",
            "2024-01-31",
        ]
    )
    assert (
        capsys.readouterr().out
        == "snapshot: 7 rows upserted\ndetail: 7 rows upserted\n"
    )

    main(
        [
            "export",
            *state_args,
            "--downloads",
            str(tmp_path / "csv"),
            "--day",
            "2024-01-22",
        ]
    )
    (csv_file,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert (
        csv_file.read_text()
        .splitlines()[1]
        .startswith("FLOR,2024-01-22,Flor,RECEIVER,1,")
    )

    main(
        ["close-bonus", *data_args, *state_args, "--output", str(tmp_path / "summary")]
    )
    summary_df = spark.read.parquet(str(tmp_path / "summary"))
    assert collect_sorted_rows(summary_df, "bonus_month", "workers", "total_moves") == [
        (1, 3, 20),
        (12, 2, 42),
    ]

    main(["sync-log", *data_args, *state_args])
    main(["change-hours", *data_args, *state_args, "--start", "2024-01-01"])
    main(["close-month", *data_args, *state_args, "--month", "2024-01"])
    assert "| worker|  FLOR|" in capsys.readouterr().out
    main(["leaderboard", *state_args, "--month", "2024-01"])
    assert "FLOR" in capsys.readouterr().out
    main(["dashboard", *state_args, "--start", "2024-01-22"])
    assert "| week|  2024-01-22|" in capsys.readouterr().out

    main(["tidy", *state_args])
    unused_dirs = set(capsys.readouterr().out.splitlines())
    tables = State(spark, state_args[1]).tables().values()
    assert unused_dirs and not unused_dirs & {
        folder for table in tables for folder in table.folders()
    }


def test_watch_ingests_export_into_snapshot_and_view(
    spark, state, example, inbox, capsys
):
    state.workers.replace(
        make_dataframe(spark, "workers", [{"username": "Flor", "status": "active"}])
    )
    path_args = ["--data", example.folder, "--state", state.folder]
    main(["watch", *path_args, "--inbox", str(inbox), "--once"])
    join_clause = (
        "daily_snapshot JOIN daily_productivity USING (username, work_day, box_moves)"
    )
    main(
        ["sql", *path_args, f"SELECT username, work_day, box_moves FROM {join_clause}"]
    )
    assert "|    FLOR|2024-01-22|        1|" in capsys.readouterr().out


def test_query_command_previews_named_query(spark, example, capsys):
    main(["query", "daily_log_lines", "--data", example.folder])
    assert "|2024-01-15|        4|" in capsys.readouterr().out


def test_query_command_accepts_only_declared_date_parameters(spark, example, capsys):
    query_args = ["query", "review_pending_workers", "--data", example.folder]
    main([*query_args, "--set", "today=2024-01-20"])
    assert "2024-01-15 09:00:00" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="it takes: today"):
        main([*query_args, "--set", "start=2024-01-20"])
