"""Read-only reports built from the stored tables. Each reads only the weeks it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floorstats.functions.days import DateRanges
from floorstats.operators import ranking, trends
from floorstats.rules import RULES, Rules
from floorstats.sources.state import State


def dashboard(spark: SparkSession, state_dir: str, start: date, end: date) -> DataFrame:
    """Return overall totals and rates for each day in the range and each full week it overlaps."""
    state = State(spark, state_dir)
    days = DateRanges.between(start, end)
    return trends.dashboard(
        state.daily_snapshot.read_days(days),
        state.weekly_snapshot.read_days(days.whole_weeks()),
        state.manual_log.read_days(days),
        state.day_notes.read(),
    )


def leaderboard(
    state: State, year: int, month: int, top_n: int = 10, rules: Rules = RULES
) -> DataFrame:
    """Return the top workers to date for a bonus month, whether it is open or closed."""
    daily_df = state.daily_snapshot.read_days(
        DateRanges.of_bonus_month(year, month, rules)
    )
    return ranking.leaderboard(ranking.compute_period_totals(daily_df, rules), top_n)
