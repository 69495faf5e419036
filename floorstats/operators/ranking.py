"""Rank workers by total moves per bonus period and analyze what affects their ranks."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorstats.functions.clock import (
    BONUS_PERIOD_KEY,
    bonus_period,
    start_of_day,
    period_start,
)
from floorstats.functions.columns import sum_columns
from floorstats.functions.measures import MEASURES_AND_TOTAL, WORKER_DAY_KEY
from floorstats.functions.scans import move_day
from floorstats.operators.credits import compute_pallet_credits, compute_scan_credits
from floorstats.operators.order_statistics import with_ranks
from floorstats.operators.productivity import (
    drop_undated_rows,
    compute_daily_rates,
    worker_days,
)
from floorstats.operators.scans import get_counted_scans
from floorstats.rules import RULES, Rules

_RANKING_COLUMNS = (*BONUS_PERIOD_KEY, "username", "total_moves", "bonus_rank")


def compute_period_totals(
    daily: DataFrame,
    rules: Rules = RULES,
    also: Sequence[str] = (),
    labels: Sequence[str] = ("full_name", "job_role"),
) -> DataFrame:
    """Sum measures per worker and bonus period, taking ``labels`` from the latest work day."""
    latest_labels = [F.max_by(name, "work_day").alias(name) for name in labels]
    return (
        drop_undated_rows(daily)
        .groupBy(*bonus_period("work_day", rules), "username")
        .agg(
            *latest_labels,
            F.count("*").alias("days"),
            *sum_columns([*MEASURES_AND_TOTAL, *also]),
        )
    )


def bonus_ranking(totals: DataFrame) -> DataFrame:
    """Rank ``compute_period_totals`` rows by total moves. Ties share a rank and leave a gap."""
    return with_ranks(totals, BONUS_PERIOD_KEY, {"bonus_rank": "total_moves"})


def leaderboard(totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N ``compute_period_totals`` rows per period, breaking ties by username.

    Spark applies the ``row_number`` limit in every task before the shuffle, so only a few rows
    per task and period reach the final sort. The discarded rows cannot outrank the top N.
    """
    period_window = Window.partitionBy(*BONUS_PERIOD_KEY)
    rank_window = period_window.orderBy(F.desc("total_moves"))
    place = F.row_number().over(
        period_window.orderBy(F.desc("total_moves"), "username")
    )
    leaders = totals.withColumn("place", place).filter(F.col("place") <= top_n)
    return leaders.select(
        *BONUS_PERIOD_KEY,
        "place",
        "username",
        "full_name",
        "total_moves",
        F.rank().over(rank_window).cast("bigint").alias("bonus_rank"),
        (F.max("total_moves").over(rank_window) - F.col("total_moves")).alias(
            "behind_leader"
        ),
    ).orderBy(*BONUS_PERIOD_KEY, "place")


def compute_rank_changes(totals: DataFrame) -> DataFrame:
    """Compute each worker's change in rank and moves from the immediately preceding period."""
    ranking = bonus_ranking(totals.select(*BONUS_PERIOD_KEY, "username", "total_moves"))
    month_index = F.col("bonus_year") * 12 + F.col("bonus_month")
    worker_window = Window.partitionBy("username").orderBy(month_index)
    is_consecutive = F.lag(month_index).over(worker_window) == month_index - 1

    def get_previous_value(name: str) -> Column:
        return F.when(is_consecutive, F.lag(name).over(worker_window))

    with_previous = ranking.withColumns(
        {
            "previous_rank": get_previous_value("bonus_rank"),
            "previous_moves": get_previous_value("total_moves"),
        }
    )
    streak_start = F.max(F.when(F.isnull("previous_rank"), month_index)).over(
        worker_window
    )
    return with_previous.select(
        *_RANKING_COLUMNS,
        "previous_rank",
        (F.col("previous_rank") - F.col("bonus_rank")).alias("places_gained"),
        (F.col("total_moves") - F.col("previous_moves")).alias("moves_change"),
        F.min("bonus_rank").over(worker_window).alias("best_rank_so_far"),
        (month_index - streak_start + 1).cast("bigint").alias("periods_in_a_row"),
    )


def compute_special_client_effect(
    scans: DataFrame,
    log: DataFrame,
    workers: DataFrame,
    aliases: DataFrame,
    schedule: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """Compare totals and ranks with and without the special client rule."""
    baseline_credits = compute_pallet_credits(
        log, aliases, replace(rules, special_client=None)
    )
    daily_credits = worker_days(
        compute_scan_credits(get_counted_scans(scans, rules)),
        compute_pallet_credits(log, aliases, rules),
        baseline_credits.select(
            *WORKER_DAY_KEY, F.col("pallets_out").alias("plain_out")
        ),
    ).withColumn("uplift", F.col("pallets_out") - F.col("plain_out"))
    daily = compute_daily_rates(daily_credits, workers, schedule, keep=["uplift"])
    return _rank_with_and_without(
        daily, "uplift", "plain_moves", "plain_rank", rules
    ).select(
        *_RANKING_COLUMNS,
        "plain_moves",
        "plain_rank",
        "uplift",
        (F.col("plain_rank") - F.col("bonus_rank")).alias("places_gained"),
    )


def compute_late_upload_effect(
    scans: DataFrame,
    log: DataFrame,
    workers: DataFrame,
    aliases: DataFrame,
    schedule: DataFrame,
    grace_days: int = 1,
    rules: Rules = RULES,
) -> DataFrame:
    """Compare current totals and ranks with those at close, ``grace_days`` after the period ends."""
    cutoff_date = F.date_add(
        F.add_months(period_start(move_day(), rules), 1), grace_days
    )
    late_moves = (
        (F.col("loaded_at") >= start_of_day(cutoff_date))
        .cast("bigint")
        .alias("late_moves")
    )
    daily_credits = worker_days(
        compute_scan_credits(get_counted_scans(scans, rules), late_moves),
        compute_pallet_credits(log, aliases, rules),
    )
    daily = compute_daily_rates(daily_credits, workers, schedule, keep=["late_moves"])
    ranked = _rank_with_and_without(
        daily, "late_moves", "moves_at_close", "rank_at_close", rules
    )
    return ranked.select(
        *_RANKING_COLUMNS, "late_moves", "moves_at_close", "rank_at_close"
    )


def _rank_with_and_without(
    daily: DataFrame, excluded_col: str, net_col: str, rank_col: str, rules: Rules
) -> DataFrame:
    """Rank by total moves and by ``net_col``, which is the total minus ``excluded_col``."""
    totals = compute_period_totals(daily, rules, also=[excluded_col]).select(
        *BONUS_PERIOD_KEY,
        "username",
        "total_moves",
        excluded_col,
        (F.col("total_moves") - F.col(excluded_col)).alias(net_col),
    )
    return with_ranks(
        totals, BONUS_PERIOD_KEY, {"bonus_rank": "total_moves", rank_col: net_col}
    )
