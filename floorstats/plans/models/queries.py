"""Sketch-based estimates and lightweight models for targets, roles and staffing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floorstats.operators import behaviour, estimates, planning
from floorstats.plans import defaults
from floorstats.plans.starting_points import build_daily_view
from floorstats.sources.inputs import Inputs


def approx_distinct_lpns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct LPN count per client and bonus period."""
    return estimates.estimate_distinct_labels(Inputs(spark, data_dir).scans())


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily rate percentiles per role and bonus period to help set fair targets."""
    return estimates.estimate_rate_percentiles(
        build_daily_view(Inputs(spark, data_dir))
    )


def approx_scan_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time between scans by scan kind and hour of day."""
    return estimates.estimate_gap_percentiles(Inputs(spark, data_dir).scans())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently scanned products with approximate scan counts."""
    return estimates.estimate_frequent_products(Inputs(spark, data_dir).scans())


def suggest_worker_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a role for each high-activity login based on other workers' scan patterns."""
    inputs = Inputs(spark, data_dir)
    return behaviour.suggest_roles(inputs.scans(), inputs["workers"])


def cluster_work_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster logins into four peer groups by scan mix and timing."""
    return behaviour.cluster_logins(Inputs(spark, data_dir).scans())


def forecast_client_moves(
    spark: SparkSession, data_dir: str, start: date = defaults.FORECAST_START
) -> DataFrame:
    """Forecast each client's daily scan count for the four weeks from ``start``."""
    return planning.forecast_scans(Inputs(spark, data_dir).scans(), start)


def fit_move_time_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate minutes per scan by kind to assess whether moves should be weighted equally."""
    return planning.estimate_move_time_weights(Inputs(spark, data_dir).scans())
