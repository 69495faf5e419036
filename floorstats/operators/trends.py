"""Overall dashboard trends. The first aggregation reduces the data to one row per day or week."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorstats.functions.clock import bonus_period, iso_weekday
from floorstats.functions.columns import first_match, sum_columns, fill_nulls_with_zero
from floorstats.functions.measures import (
    MEASURES_AND_TOTAL,
    moves_per_hour,
    sum_effective_hours,
)
from floorstats.operators.credits import filter_flow_lines
from floorstats.operators.productivity import drop_undated_rows
from floorstats.rules import RULES, Rules
from floorstats.sources.inputs import union_by_name
from floorstats.sources.scratch import materialize


def daily_log_lines(log: DataFrame) -> DataFrame:
    """Count inbound and outbound log lines (not pallets) per day."""
    return (
        drop_undated_rows(filter_flow_lines(log))
        .groupBy("work_day")
        .agg(F.count("*").alias("log_lines"))
    )


def compute_daily_trend(
    daily: DataFrame, log: DataFrame, notes: DataFrame
) -> DataFrame:
    """Compute each day's overall rate (total moves / total hours), with its log volume and note."""
    daily_totals = (
        drop_undated_rows(daily)
        .groupBy("work_day")
        .agg(
            F.count("*").alias("workers"),
            *sum_columns(["total_moves"]),
            sum_effective_hours(),
        )
        .withColumn("moves_per_hour", moves_per_hour())
    )
    return _with_log_volume_and_notes(daily_totals, log, notes)


def dashboard(
    daily: DataFrame, weekly: DataFrame, log: DataFrame, notes: DataFrame
) -> DataFrame:
    """Return overall totals and rates at day and week ``grain``, with daily log volume and notes."""

    def aggregate_totals(df: DataFrame, grain: str, period_col: str) -> DataFrame:
        agg_exprs = (
            F.count("*").alias("workers"),
            *sum_columns(MEASURES_AND_TOTAL),
            sum_effective_hours(),
        )
        totals = df.groupBy(F.lit(grain).alias("grain"), period_col).agg(*agg_exprs)
        return totals.withColumn("moves_per_hour", moves_per_hour())

    daily_totals = _with_log_volume_and_notes(
        aggregate_totals(daily, "day", "work_day"), log, notes
    )
    weekly_totals = aggregate_totals(weekly, "week", "week_start")
    rename_map = dict.fromkeys(("work_day", "week_start"), "period_start")
    return union_by_name(
        daily_totals.withColumnsRenamed(rename_map),
        weekly_totals.withColumnsRenamed(rename_map),
    )


def _with_log_volume_and_notes(
    daily_totals: DataFrame, log: DataFrame, notes: DataFrame
) -> DataFrame:
    return (
        daily_totals.join(daily_log_lines(log), "work_day", "left")
        .join(notes, "work_day", "left")
        .select(
            *daily_totals.columns,
            *fill_nulls_with_zero(["log_lines"]),
            "note",
            "author",
        )
    )


def compute_weekly_trend(weekly: DataFrame) -> DataFrame:
    """Compute overall weekly totals, rates and week-over-week rate changes."""
    totals = weekly.groupBy("week_start").agg(
        F.count("*").alias("workers"),
        F.sum("days").alias("worker_days"),
        *sum_columns(MEASURES_AND_TOTAL),
        sum_effective_hours(),
    )
    trend = materialize(totals.withColumn("moves_per_hour", moves_per_hour()))
    previous_week = trend.select(
        F.date_add("week_start", 7).alias("week_start"),
        F.col("moves_per_hour").alias("before"),
    )
    rate_change = (
        (F.col("moves_per_hour") - F.col("before"))
        .cast("decimal(18,2)")
        .alias("rate_change")
    )
    return trend.join(previous_week, "week_start", "left").select(
        *trend.columns, rate_change
    )


def compute_flow_correlation(trend: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute the correlation and slope of daily rate against log line count per bonus period."""
    lines = F.col("log_lines").cast("double")
    rate = F.col("moves_per_hour").cast("double")
    lines_vary, rate_varies = (F.min(value) < F.max(value) for value in (lines, rate))
    covariance = F.covar_pop(lines, rate)
    correlation = F.try_divide(covariance, F.stddev_pop(lines) * F.stddev_pop(rate))
    slope = F.when(rate_varies, F.try_divide(covariance, F.var_pop(lines))).otherwise(
        0.0
    )
    return (
        trend.filter(F.col("effective_hours") > 0)
        .groupBy(*bonus_period("work_day", rules))
        .agg(
            F.count("*").alias("days"),
            F.avg(lines).alias("mean_lines"),
            F.avg(rate).alias("mean_rate"),
            F.when(lines_vary & rate_varies, correlation).alias("correlation"),
            F.when(lines_vary, slope).alias("slope"),
        )
    )


def find_outlier_days(
    trend: DataFrame, tolerance: Decimal = Decimal("0.2")
) -> DataFrame:
    """Return days whose rate is outside a relative ``tolerance`` of their weekday's median."""
    rate = F.col("moves_per_hour")
    median_rate = F.col("usual_rate")
    weekday_window = Window.partitionBy(iso_weekday("work_day"))
    working_days = trend.filter(F.col("effective_hours") > 0)
    # Spark's built-in median returns a double, which could misclassify a rate exactly on a threshold.
    median_offset = (
        2 * F.row_number().over(weekday_window.orderBy(rate))
        - F.count("*").over(weekday_window)
        - 1
    )
    median_expr = (
        F.avg(F.when(F.abs("off_centre") <= 1, rate))
        .over(weekday_window)
        .cast("decimal(19,3)")
    )
    with_median = working_days.withColumn("off_centre", median_offset).withColumn(
        "usual_rate", median_expr
    )
    direction = first_match(
        {
            "low": rate < median_rate * F.lit(1 - tolerance),
            "high": rate > median_rate * F.lit(1 + tolerance),
        }
    )
    return with_median.filter((median_rate > 0) & direction.isNotNull()).select(
        "work_day",
        direction.alias("direction"),
        "moves_per_hour",
        "usual_rate",
        "workers",
        "log_lines",
        "note",
        (F.isnotnull("note") & (F.col("note") != "")).alias("explained"),
    )
