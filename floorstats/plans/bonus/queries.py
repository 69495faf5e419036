"""Queries for bonus pools, staff bonuses and worker rankings."""

from pyspark.sql import DataFrame, SparkSession

from floorstats.jobs import bonus as jobs
from floorstats.jobs.forms import apply_absence_edits
from floorstats.operators import payouts, pools, ranking
from floorstats.operators.edits import filter_accepted
from floorstats.operators.productivity import compute_login_activity
from floorstats.operators.worker_history import aggregate_moves_by_status
from floorstats.plans.starting_points import (
    build_daily_view,
    get_productivity_inputs,
    create_state_with_workers,
    get_worker_states,
)
from floorstats.sources.inputs import Inputs
from floorstats.sources.state import State


def bonus_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank workers by total moves in each bonus period."""
    return ranking.bonus_ranking(_load_period_totals(spark, data_dir))


def bonus_leaderboard(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the top workers in each bonus period, ordered by rank."""
    return ranking.leaderboard(_load_period_totals(spark, data_dir), top_n)


def bonus_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worker rank changes between consecutive bonus periods."""
    return ranking.compute_rank_changes(_load_period_totals(spark, data_dir))


def special_client_rank_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the special client's outbound pallets affect each worker's total and rank."""
    return ranking.compute_special_client_effect(
        **get_productivity_inputs(Inputs(spark, data_dir))
    )


def late_upload_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how scans uploaded after period close affect each worker's total and rank."""
    return ranking.compute_late_upload_effect(
        **get_productivity_inputs(Inputs(spark, data_dir))
    )


def bonus_moves_as_of_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bonus move totals using point-in-time and current worker status."""
    inputs = Inputs(spark, data_dir)
    daily_activity = compute_login_activity(
        inputs.scans(), inputs["manual_log"], inputs["worker_aliases"]
    )
    return aggregate_moves_by_status(daily_activity, get_worker_states(inputs))


def worker_bonus_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each worker's share of the monthly pool from moves, rank, factor and absences."""
    inputs = Inputs(spark, data_dir)
    return payouts.compute_worker_payouts(
        build_daily_view(inputs), inputs["shift_schedule"], _load_pools(inputs)
    )


def maintain_absence_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply absence edits and return the resulting marks per worker and bonus month."""
    inputs = Inputs(spark, data_dir)
    state = create_state_with_workers(inputs)
    apply_absence_edits(state, inputs["absence_edits"])
    return state.absence_marks.read()


def upsert_bonus_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each month's billed pallets, tier rate and resulting bonus pool."""
    state = State.scratch(spark)
    jobs.apply_pool_edits(state, Inputs(spark, data_dir)["pool_edits"])
    return state.pools.read()


def billed_vs_logged_pallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each pool's billed pallets against the manual log."""
    inputs = Inputs(spark, data_dir)
    return pools.compare_billed_and_logged(_load_pools(inputs), inputs["manual_log"])


def maintain_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply staff edits, assigning IDs to new members, and return the staff table."""
    state = State.scratch(spark)
    jobs.apply_staff_edits(state, Inputs(spark, data_dir)["staff_edits"])
    return state.staff.read().drop("created_at")


def upsert_staff_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one evaluation per staff member and month, snapshotting its pool and gift values."""
    return (
        _build_evaluation_state(Inputs(spark, data_dir))
        .evaluations.read()
        .drop("created_at")
    )


def cascade_staff_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade staff deletes to stored evaluations and report the deleted evaluations."""
    inputs = Inputs(spark, data_dir)
    state = State.scratch(spark)
    jobs.apply_evaluation_edits(state, inputs["evaluation_edits"], check_staff=False)
    jobs.apply_staff_edits(state, inputs["staff_edits"])
    return jobs.get_deleted_evaluation_edits(state)


def staff_bonus_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active staff member's payout for every month with a bonus pool."""
    return jobs.staff_sheet(_build_evaluation_state(Inputs(spark, data_dir)))


def close_bonus_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bonus job end to end and summarize each period."""
    inputs = Inputs(spark, data_dir)
    return jobs.close_periods(
        State.scratch(spark), build_daily_view(inputs), **_load_forms(inputs)
    )


def _load_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.compute_period_totals(build_daily_view(Inputs(spark, data_dir)))


def _load_pools(inputs: Inputs) -> DataFrame:
    return pools.bonus_pools(
        filter_accepted(pools.validate_pool_edits(inputs["pool_edits"]))
    )


def _load_forms(inputs: Inputs) -> dict[str, DataFrame]:
    return {table_name: inputs[table_name] for table_name in jobs.BONUS_EDIT_TABLES}


def _build_evaluation_state(inputs: Inputs) -> State:
    state = State.scratch(inputs.spark)
    jobs.apply_bonus_edits(state, **_load_forms(inputs))
    return state
