"""Jobs that maintain the worker master and alias tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import audit_timestamp
from floorstats.jobs.forms import ingest_edits
from floorstats.operators import roster
from floorstats.operators.aliases import alias_outcomes
from floorstats.operators.edits import refused
from floorstats.sources.scratch import materialize, spool
from floorstats.sources.state import State


def register_pending(
    state: State, logins: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Register unknown logins from ``summarize_logins`` as pending and return the new rows."""
    unknown_logins = roster.find_unknown_logins(logins, state.workers.read())
    registrations = materialize(roster.build_pending_registrations(unknown_logins))
    state.workers.append(registrations.withColumn("created_at", audit_timestamp(now)))
    return registrations


def track_logins(state: State, scans: DataFrame, now: datetime | None = None) -> None:
    """Register unknown logins in ``scans`` and record sightings of all auto-registered logins.

    Sightings are written first because a registered login is only tracked if it has a sighting.
    """
    untracked_workers = state.workers.read().join(
        state.sightings.read(), "username", "left_anti"
    )
    tracked_logins = spool(
        roster.find_unknown_logins(roster.summarize_logins(scans), untracked_workers)
    )
    state.sightings.append(tracked_logins)
    register_pending(state, tracked_logins, now)


def apply_decisions(state: State, edits: DataFrame) -> None:
    """Accept or reject pending workers, and quarantine decisions that cannot be applied."""
    validated_decisions = roster.validate_decisions(edits).distinct()
    state.workers.replace(
        roster.apply_decisions(state.workers.read(), validated_decisions)
    )
    unapplied_decisions = roster.reject_unapplied_decisions(
        validated_decisions, state.workers.read()
    )
    state.edits("worker_edits").quarantine.insert_missing(refused(unapplied_decisions))


def apply_worker_edits(state: State, edits: DataFrame) -> None:
    """Merge upserts and deletes into the worker master, unless superseded by a later edit."""
    tables = state.edits("worker_edits")
    new_edits = ingest_edits(
        tables, roster.validate_worker_edits(edits, state.aliases.read())
    )
    if new_edits.isEmpty():
        return
    edit_history = roster.filter_edits_by_logins(
        tables.journal.read(), new_edits
    ).unionByName(new_edits)
    latest_edits = roster.get_latest_worker_edits(edit_history).join(
        new_edits, "edit_id", "left_semi"
    )
    updated_workers = roster.apply_latest_edits(state.workers.read(), latest_edits)
    state.workers.replace(roster.with_created_at(updated_workers, edit_history))
    tables.journal.append(new_edits)


def submit_aliases(
    state: State, submissions: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Insert aliases submitted with ``edit_id`` and ``edited_at``, returning each ``outcome``.

    Existing mappings take precedence. Submissions with missing fields or an unknown worker are
    quarantined.
    """
    outcomes = spool(
        alias_outcomes(submissions, state.aliases.read(), state.workers.read())
    )
    invalid_df = outcomes.filter(F.col("outcome").isin("missing", "unknown_worker"))
    state.refused_aliases.insert_missing(
        invalid_df.withColumnRenamed("outcome", "reject_reason")
    )
    state.aliases.append(
        outcomes.filter("outcome = 'inserted'").withColumn(
            "created_at", audit_timestamp(now)
        )
    )
    return outcomes


def add_aliases(
    state: State, aliases: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Run ``submit_aliases`` with generated edit metadata and return the inserted aliases."""
    alias_cols = ("alias_name", "username")
    edit_metadata = {
        "edit_id": F.xxhash64(F.to_json(F.struct(*alias_cols))),
        "edited_at": audit_timestamp(now),
    }
    outcomes = submit_aliases(
        state, aliases.select(*alias_cols).withColumns(edit_metadata), now
    )
    return outcomes.filter("outcome = 'inserted'").select(*alias_cols)
