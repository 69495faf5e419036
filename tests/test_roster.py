"""Tests for maintaining the stored workers, aliases and day notes across multiple runs."""

from floorstats.jobs import roster
from floorstats.jobs.forms import apply_note_edits
from floorstats.jobs.initial_load import store_roster
from floorstats.operators.aliases import full_name_aliases
from floorstats.operators.roster import summarize_logins
from tests.support.stops import run_with_crashes
from tests.support.tables import make_dataframe, collect_sorted_rows


def edit(edit_id: int, day: int, kind: str, **fields) -> dict:
    return {
        "edit_id": edit_id,
        "edited_at": f"2024-02-{day:02d}",
        "edit_kind": kind,
        **fields,
    }


def test_unknown_logins_are_registered_once(state, example):
    store_roster(state, example)
    logins_df = summarize_logins(example.scans())
    assert collect_sorted_rows(
        roster.register_pending(state, logins_df), "username", "origin"
    ) == [
        ("ANITA", "box_moves"),
        ("NUEVO", "box_moves"),
        ("OTRO", "dest_moves"),
    ]
    assert roster.register_pending(state, logins_df).isEmpty()
    assert state.workers.read().count() == 7


def test_first_valid_decision_is_applied_and_others_are_quarantined(
    spark, state, example
):
    store_roster(state, example)
    decisions = [
        edit(1, 1, "accept", username="caro", full_name="", job_role="HELPER"),
        edit(2, 2, "accept", username="caro", full_name="Caro"),
        edit(3, 9, "reject", username="CARO"),
        edit(4, 3, "accept", username="caro", full_name="Carolina", job_role="HELPER"),
        edit(5, 1, "reject", username="ANA"),
        edit(6, 1, "reject", username="NADIE"),
        edit(7, 1, "reject"),
        edit(8, 1, "delete", username="DINO"),
    ]
    for _ in range(2):
        roster.apply_decisions(
            state, make_dataframe(spark, "worker_edits", decisions * 2)
        )

    assert collect_sorted_rows(
        state.workers.read(), "full_name", "factor", "status", "decision_id"
    ) == [
        ("Ana", "0.70", "active", None),
        ("Beto", "0.70", "active", None),
        ("Carolina", None, "active", 4),
        ("Dino", "0.70", "inactive", None),
    ]
    assert collect_sorted_rows(
        state.edits("worker_edits").quarantine.read(), "edit_id", "reject_reason"
    ) == [
        (1, "missing_name"),
        (2, "missing_role"),
        (3, "already_decided"),
        (5, "not_pending"),
        (6, "unknown_worker"),
        (7, "missing_username"),
    ]


def test_out_of_order_edit_does_not_overwrite_or_restore_worker(spark, state, example):
    store_roster(state, example)
    first_batch = [
        edit(1, 5, "save", username="beto", status="inactive"),
        edit(2, 5, "delete", username="DINO"),
        edit(3, 5, "delete", username="CARO"),
        edit(4, 5, "delete", username="ana"),
    ]
    second_batch = [
        edit(5, 4, "save", username="BETO", status="active"),
        edit(6, 4, "save", username="DINO", status="active"),
        edit(7, 6, "save", username="caro", status="active"),
        edit(8, 6, "save", username="EVA", status="Active"),
    ]
    roster.apply_worker_edits(state, make_dataframe(spark, "worker_edits", first_batch))
    all_edits_df = make_dataframe(spark, "worker_edits", first_batch + second_batch)
    run_with_crashes(
        lambda: roster.apply_worker_edits(state, all_edits_df), "applied_worker_edits"
    )

    assert collect_sorted_rows(
        state.workers.read(), "username", "status", "last_edit_id"
    ) == [
        ("ANA", "active", None),
        ("Beto", "inactive", 1),
        ("CARO", "active", 7),
    ]
    rejected_df = state.edits("worker_edits").quarantine.read()
    assert collect_sorted_rows(rejected_df, "edit_id", "reject_reason") == [
        (4, "has_aliases"),
        (8, "bad_status"),
    ]


def test_add_aliases_preserves_existing_aliases_and_is_idempotent(
    spark, state, example
):
    state.workers.replace(example["workers"])
    state.aliases.replace(
        make_dataframe(spark, "worker_aliases", [("ANA", "DINO"), ("beto", "DINO")])
    )
    candidates_df = full_name_aliases(example["workers"])
    assert collect_sorted_rows(roster.add_aliases(state, candidates_df)) == [
        ("BETO", "Beto")
    ]
    assert roster.add_aliases(state, candidates_df).isEmpty()
    stored_rows = collect_sorted_rows(state.aliases.read(), "alias_name", "username")
    assert stored_rows == [("ANA", "DINO"), ("BETO", "Beto"), ("beto", "DINO")]


def test_invalid_aliases_are_quarantined_once(spark, state, example):
    store_roster(state, example)
    candidates_df = make_dataframe(
        spark, "worker_aliases", [("Bet", "BETO"), ("Bet", "BETO"), (None, "ANA")]
    )
    for _ in range(2):
        assert roster.add_aliases(state, candidates_df).isEmpty()
    rejected_rows = collect_sorted_rows(
        state.refused_aliases.read(), "alias_name", "reject_reason"
    )
    assert rejected_rows == [(None, "missing"), ("Bet", "unknown_worker")]


def test_late_delete_updates_note_created_at(spark, state):
    first_batch = [
        edit(1, 1, "save", work_day="2024-01-15", note="rain", author="lead"),
        edit(2, 3, "save", work_day="2024-01-15", note=""),
        edit(3, 1, "save", work_day="2024-01-16", note="strike"),
        edit(4, 1, "save", work_day="2024-01-17", note="audit"),
    ]
    second_batch = [
        edit(5, 2, "delete", work_day="2024-01-15"),
        edit(6, 2, "delete", work_day="2024-01-16"),
        edit(7, 2, "save", work_day="2024-01-17"),
    ]
    for batch in (first_batch, second_batch, first_batch):
        apply_note_edits(state, make_dataframe(spark, "note_edits", batch))

    assert collect_sorted_rows(
        state.day_notes.read(), "work_day", "note", "author", "created_at"
    ) == [
        ("2024-01-15", "", None, "2024-02-03 00:00:00"),
        ("2024-01-17", "audit", None, "2024-02-01 00:00:00"),
    ]
    rejected_df = state.edits("note_edits").quarantine.read()
    assert collect_sorted_rows(rejected_df, "reject_reason") == [("missing_note",)]
