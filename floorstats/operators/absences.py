"""Absence flags entered manually by the office for each worker and bonus month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import BONUS_PERIOD_KEY
from floorstats.functions.scans import login
from floorstats.operators.edits import (
    invalid_period_reasons,
    get_latest_edits,
    add_reject_reason,
)
from floorstats.operators.lookups import join_lookup


def validate_absence_edits(edits: DataFrame, workers: DataFrame) -> DataFrame:
    """Upper-case usernames and flag invalid months or unknown workers, ignoring worker status."""
    known_workers = workers.select(
        login().alias("username"), F.lit(True).alias("is_known")
    )
    joined = join_lookup(
        edits.withColumn("username", login()), known_workers, ["username"]
    )
    reasons = {**invalid_period_reasons(), "unknown_worker": F.isnull("is_known")}
    return add_reject_reason(joined, reasons).drop("is_known")


def absence_marks(edits: DataFrame) -> DataFrame:
    """Return the latest absence flag for each worker and month, treating null as false."""
    return get_latest_edits(edits, "username", *BONUS_PERIOD_KEY).select(
        "username",
        *BONUS_PERIOD_KEY,
        F.col("absent").eqNullSafe(True).alias("absent"),
        F.col("edited_at").alias("updated_at"),
    )
