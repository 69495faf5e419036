"""Queries for worker activity over time and LPN movements between locations."""

from pyspark.sql import DataFrame, SparkSession

from floorstats.operators import labels, workload
from floorstats.sources.inputs import Inputs


def work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each login's scans, splitting on gaps longer than 30 minutes."""
    return workload.work_sessions(Inputs(spark, data_dir).scans())


def hourly_workload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate workload by weekday and hour, including uncredited evening hours."""
    return workload.build_hourly_profile(Inputs(spark, data_dir).scans())


def back_and_forth_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each login's immediately reversed LPN moves, which inflate its move count."""
    return labels.reversals(Inputs(spark, data_dir).scans())


def putaway_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each LPN's lead time from the last receiving scan to the first forklift move."""
    return labels.putaway_lead_times(Inputs(spark, data_dir).scans())


def lpn_trail_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moves that do not start at the LPN's last known location, suggesting missing scans."""
    return labels.find_location_mismatches(Inputs(spark, data_dir).scans())


def location_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell times and the current LPN count for each location."""
    return labels.compute_dwell_times(Inputs(spark, data_dir).scans())


def location_traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by traffic to identify likely bottlenecks."""
    return labels.rank_locations_by_traffic(Inputs(spark, data_dir).scans())
