"""Queries on the worker master, its history, and the aliases that link the manual log to it."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorstats.functions.measures import MEASURES_AND_TOTAL, WORKER_DAY_KEY
from floorstats.functions.scans import login
from floorstats.jobs import bonus
from floorstats.jobs import roster as jobs
from floorstats.jobs.initial_load import store_roster
from floorstats.jobs.refresh import backfill
from floorstats.operators import aliases, crews, roster, worker_history
from floorstats.operators.lookups import prefilter_by_keys
from floorstats.plans import defaults
from floorstats.plans.starting_points import (
    build_daily_view,
    create_state_with_workers,
    get_worker_states,
)
from floorstats.sources.inputs import Inputs, union_by_name
from floorstats.sources.state import State


def scanner_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each scanner login with its source tables and when it was first and last seen."""
    return roster.summarize_logins(Inputs(spark, data_dir).scans())


def detect_pending_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register logins missing from the worker master as pending, and return them."""
    inputs = Inputs(spark, data_dir)
    return jobs.register_pending(
        create_state_with_workers(inputs), roster.summarize_logins(inputs.scans())
    )


def review_pending_workers(
    spark: SparkSession, data_dir: str, today: date = defaults.LAST_SCAN_DAY
) -> DataFrame:
    """Summarize pending workers' scans over the last 30 days to help identify their roles."""
    inputs = Inputs(spark, data_dir)
    return roster.summarize_pending_scans(inputs.scans(), inputs["workers"], today)


def apply_worker_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new logins, accept or reject pending workers, and return the worker master."""
    return roster.format_master_report(
        _build_decision_state(Inputs(spark, data_dir)).workers.read(), "decision_id"
    )


def onboarding_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept pending workers and backfill their full history into the daily snapshot."""
    inputs = Inputs(spark, data_dir)
    state = _build_decision_state(inputs)
    reviewed_workers = state.workers.read().filter(F.isnotnull("decision_id"))
    worker_scans = prefilter_by_keys(inputs.scans(), reviewed_workers, [login()])
    backfill(
        state,
        build_daily_view(inputs, scans=worker_scans, workers=reviewed_workers),
        datetime.now(UTC),
    )
    decisions = roster.format_master_report(reviewed_workers, "decision_id").select(
        "username", "decision_id"
    )
    return (
        state.daily_snapshot.read()
        .select(
            *WORKER_DAY_KEY,
            "full_name",
            "job_role",
            *MEASURES_AND_TOTAL,
            "moves_per_hour"
        )
        .join(decisions, "username")
    )


def maintain_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a batch of upserts and deletes, and return the worker master."""
    inputs = Inputs(spark, data_dir)
    state = create_state_with_workers(inputs)
    state.aliases.replace(inputs["worker_aliases"])
    jobs.apply_worker_edits(state, inputs["worker_edits"])
    return roster.format_master_report(state.workers.read(), "last_edit_id")


def keep_creation_stamps(
    spark: SparkSession, data_dir: str, loaded_at: datetime = defaults.ROSTER_CLOCK
) -> DataFrame:
    """Apply all edits and return audit timestamps for workers, aliases, staff and evaluations."""
    inputs = Inputs(spark, data_dir)
    state = State.scratch(spark)
    store_roster(state, inputs, loaded_at)
    jobs.apply_worker_edits(state, inputs["worker_edits"])
    bonus.apply_bonus_edits(
        state, *(inputs[table] for table in bonus.BONUS_EDIT_TABLES)
    )
    row_keys = {
        "workers": login(),
        "aliases": F.col("alias_name"),
        "staff": F.col("staff_id").cast("string"),
        "evaluations": F.concat_ws("/", *state.evaluations.key),
    }
    keyed_tables = (
        getattr(state, table)
        .read()
        .withColumns({"table_name": F.lit(table), "row_key": key})
        for table, key in row_keys.items()
    )
    return union_by_name(*keyed_tables).select(
        "table_name", "row_key", "created_at", "updated_at"
    )


def worker_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each worker's status, role, equipment and factor."""
    return worker_history.build_status_history(
        get_worker_states(Inputs(spark, data_dir))
    )


def seed_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each active worker's full name as an alias if unused, and return the alias table."""
    inputs = Inputs(spark, data_dir)
    state = create_state_with_workers(inputs)
    state.aliases.replace(inputs["worker_aliases"])
    new_aliases = jobs.add_aliases(state, aliases.full_name_aliases(inputs["workers"]))
    inserted_flags = new_aliases.select("alias_name", F.lit(True).alias("inserted"))
    stored_aliases = state.aliases.read().drop("created_at")
    return stored_aliases.join(inserted_flags, "alias_name", "left").fillna(
        {"inserted": False}
    )


def uncredited_log_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged pallets that are not credited to any worker, grouped by the logged name."""
    return aliases.find_uncredited_names(*_load_log_aliases_workers(spark, data_dir))


def alias_double_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate credit caused by aliases that differ only in case."""
    inputs = Inputs(spark, data_dir)
    return aliases.find_duplicate_credits(
        inputs["manual_log"], inputs["worker_aliases"]
    )


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching active worker for each unmatched name in the manual log."""
    return aliases.alias_suggestions(*_load_log_aliases_workers(spark, data_dir))


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias chain to its final target and detect cycles."""
    inputs = Inputs(spark, data_dir)
    return aliases.alias_chains(inputs["worker_aliases"], inputs["workers"])


def work_crews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group workers into crews by direct or transitive co-occurrence in the manual log."""
    return crews.assign_work_crews(*_load_log_aliases_workers(spark, data_dir))


def _build_decision_state(inputs: Inputs) -> State:
    state = create_state_with_workers(inputs)
    jobs.register_pending(state, roster.summarize_logins(inputs.scans()))
    jobs.apply_decisions(state, inputs["worker_edits"])
    return state


def _load_log_aliases_workers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    inputs = Inputs(spark, data_dir)
    return inputs["manual_log"], inputs["worker_aliases"], inputs["workers"]
