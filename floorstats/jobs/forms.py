"""Apply batches of form edits idempotently, tolerating duplicates, late arrivals and restarts.

Each job quarantines rejected edits, applies the edits not yet in its journal, and only then
appends them to the journal. If it fails before that last step, a rerun reapplies the same edits.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from floorstats.operators.absences import absence_marks, validate_absence_edits
from floorstats.operators.edits import filter_accepted, refused
from floorstats.operators.lookups import join_lookup
from floorstats.operators.notes import day_notes, validate_note_edits
from floorstats.sources.scratch import materialize
from floorstats.sources.state import EditTables, State
from floorstats.sources.stored import StoredTable


def ingest_edits(tables: EditTables, validated_df: DataFrame) -> DataFrame:
    """Deduplicate edits, quarantine the rejected ones, and return valid edits not yet applied."""
    deduplicated_df = validated_df.dropDuplicates(["edit_id"])
    unapplied_df = materialize(
        deduplicated_df.join(tables.journal.read(), "edit_id", "left_anti")
    )
    tables.quarantine.insert_missing(refused(unapplied_df))
    return filter_accepted(unapplied_df)


def rebuild_affected_rows(
    table: StoredTable,
    journal: StoredTable,
    new_edits: DataFrame,
    build_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Replay the full edit history of each key in ``new_edits``, then journal the new edits."""
    if new_edits.isEmpty():
        return
    affected_keys = new_edits.select(table.key).distinct()
    applied_edits = join_lookup(journal.read(), affected_keys, table.key, "left_semi")
    table.merge(build_rows(applied_edits.unionByName(new_edits)), affected_keys)
    journal.append(new_edits)


def apply_note_edits(state: State, edits: DataFrame) -> None:
    """Create, update and delete day notes."""
    tables = state.edits("note_edits")
    new_edits = ingest_edits(tables, validate_note_edits(edits))
    rebuild_affected_rows(state.day_notes, tables.journal, new_edits, day_notes)


def apply_absence_edits(state: State, edits: DataFrame) -> None:
    """Set or clear absence marks per worker and bonus month."""
    tables = state.edits("absence_edits")
    new_edits = ingest_edits(
        tables, validate_absence_edits(edits, state.workers.read())
    )
    rebuild_affected_rows(state.absence_marks, tables.journal, new_edits, absence_marks)
