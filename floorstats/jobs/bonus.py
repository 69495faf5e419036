"""Bonus jobs: update pools, staff and evaluations, then publish the ranking and staff sheet."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorstats.functions.clock import BONUS_PERIOD_KEY
from floorstats.functions.days import DateRanges
from floorstats.jobs.forms import rebuild_affected_rows, ingest_edits
from floorstats.operators import payouts, pools, ranking, staff
from floorstats.operators.lookups import join_lookup
from floorstats.rules import RULES, Rules
from floorstats.sources.inputs import union_by_name
from floorstats.sources.scratch import materialize
from floorstats.sources.state import PERIOD_NAME, State

BONUS_EDIT_TABLES = ("pool_edits", "staff_edits", "evaluation_edits")


def apply_pool_edits(state: State, edits: DataFrame, rules: Rules = RULES) -> None:
    """Upsert each month's billed pallet count, rate and bonus pool.

    Late-arriving edits also propagate to evaluations made since the edit's timestamp.
    """
    tables = state.edits("pool_edits")
    new_edits = ingest_edits(tables, pools.validate_pool_edits(edits))
    min_edit_times = new_edits.groupBy(*BONUS_PERIOD_KEY).agg(
        F.min("edited_at").alias("since")
    )
    stale_df = (
        state.evaluations.read()
        .join(min_edit_times, list(BONUS_PERIOD_KEY))
        .filter("updated_at >= since")
    )
    _rebuild_evaluations(
        state, stale_df, tables.journal.read().unionByName(new_edits), rules
    )
    rebuild_affected_rows(
        state.pools, tables.journal, new_edits, partial(pools.bonus_pools, rules=rules)
    )


def apply_staff_edits(state: State, edits: DataFrame, rules: Rules = RULES) -> None:
    """Merge upserts and deletes into the staff table. Deletes cascade to evaluations.

    Newly assigned staff ids are recorded in the journal, so a rerun does not reassign them.
    """
    tables = state.edits("staff_edits")
    new_edits = ingest_edits(tables, staff.validate_staff_edits(edits))
    all_edits = union_by_name(
        tables.journal.read(), tables.quarantine.read(), new_edits
    )
    edits_with_ids = staff.assign_staff_ids(new_edits, all_edits)
    rebuild_affected_rows(state.staff, tables.journal, edits_with_ids, staff.staff_list)
    evaluations = state.evaluations.read().join(get_staff_status(state), "staff_id")
    pool_edits = state.edits("pool_edits").journal.read()
    _rebuild_evaluations(
        state, evaluations.filter("created_at <= deleted_at"), pool_edits, rules
    )


def get_staff_status(state: State) -> DataFrame:
    return staff.staff_standing(state.edits("staff_edits").journal.read())


def get_deleted_evaluation_edits(state: State) -> DataFrame:
    """Return the applied evaluation edits removed by a cascading staff delete."""
    applied_edits = state.edits("evaluation_edits").journal.read()
    return staff.summarize_deleted_evaluations(applied_edits, get_staff_status(state))


def _build_evaluations(
    state: State, pool_edits: DataFrame, rules: Rules, edits: DataFrame
) -> DataFrame:
    active_edits = staff.filter_after_last_delete(edits, get_staff_status(state))
    return staff.evaluations(active_edits, pool_edits, rules)


def _rebuild_evaluations(
    state: State, stale_df: DataFrame, pool_edits: DataFrame, rules: Rules
) -> None:
    """Rebuild stale evaluations from the journal, deleting those with no active edits left."""
    table = state.evaluations
    if (
        not table.partitions()
        or (keys := materialize(stale_df.select(table.key))).isEmpty()
    ):
        return
    edits = join_lookup(
        state.edits("evaluation_edits").journal.read(), keys, table.key, "left_semi"
    )
    table.merge(_build_evaluations(state, pool_edits, rules, edits), keys)


def apply_evaluation_edits(
    state: State, edits: DataFrame, check_staff: bool = True, rules: Rules = RULES
) -> None:
    """Upsert one evaluation per staff member and month, with the pool as of the evaluation time.

    Set ``check_staff=False`` to import evaluations before the staff table is loaded.
    """
    tables = state.edits("evaluation_edits")
    staff_status = get_staff_status(state) if check_staff else None
    new_edits = ingest_edits(
        tables, staff.validate_evaluation_edits(edits, staff_status)
    )
    pool_edits = state.edits("pool_edits").journal.read()
    build_rows = partial(_build_evaluations, state, pool_edits, rules)
    rebuild_affected_rows(state.evaluations, tables.journal, new_edits, build_rows)


def apply_bonus_edits(
    state: State,
    pool_edits: DataFrame,
    staff_edits: DataFrame,
    evaluation_edits: DataFrame,
    rules: Rules = RULES,
) -> None:
    """Apply pool and staff edits, then the evaluation edits that depend on them."""
    apply_pool_edits(state, pool_edits, rules)
    apply_staff_edits(state, staff_edits, rules)
    apply_evaluation_edits(state, evaluation_edits, rules=rules)


def staff_sheet(state: State) -> DataFrame:
    return payouts.staff_sheet(
        state.staff.read(), state.evaluations.read(), state.pools.read()
    )


def close_periods(
    state: State,
    daily_df: DataFrame,
    pool_edits: DataFrame,
    staff_edits: DataFrame,
    evaluation_edits: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """Apply bonus edits, publish all rankings and staff sheets, and return a summary per period."""
    apply_bonus_edits(state, pool_edits, staff_edits, evaluation_edits, rules)
    state.ranking.replace(
        ranking.bonus_ranking(ranking.compute_period_totals(daily_df, rules))
    )
    state.staff_sheet.replace(staff_sheet(state))
    published = state.ranking.read(), state.staff_sheet.read()
    return payouts.summarize_periods(state.pools.read(), *published)


def close_month(
    spark: SparkSession,
    state_folder: str,
    year: int,
    month: int,
    pool_edits: DataFrame,
    staff_edits: DataFrame,
    evaluation_edits: DataFrame,
    run_no: int | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Apply bonus edits and publish one month's ranking and staff sheet from the stored snapshot.

    Reads only the weekly partitions overlapping the bonus month and leaves other published months
    unchanged. New rows are tagged with ``run_no``. Returns the rows for all published months.
    """
    state = State(spark, state_folder)
    apply_bonus_edits(state, pool_edits, staff_edits, evaluation_edits, rules)
    daily_df = state.daily_snapshot.read_days(
        DateRanges.of_bonus_month(year, month, rules)
    )
    in_month = (F.col("bonus_year") == year) & (F.col("bonus_month") == month)
    payout_inputs = (
        table.read().filter(in_month) for table in (state.evaluations, state.pools)
    )
    for table, df in (
        (
            state.ranking,
            ranking.bonus_ranking(ranking.compute_period_totals(daily_df, rules)),
        ),
        (state.staff_sheet, payouts.staff_sheet(state.staff.read(), *payout_inputs)),
    ):
        table.replace(
            df.withColumn("run_no", F.lit(run_no)), [PERIOD_NAME % (year, month)]
        )
    return payouts.combine_ranks_and_payouts(
        state.ranking.read(), state.staff_sheet.read()
    )
