"""Maintain staff records and monthly evaluations. Staff do not scan but share in the bonus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import BONUS_PERIOD_KEY
from floorstats.functions.columns import coalesce_zero
from floorstats.functions.summaries import extreme_row_fields
from floorstats.operators.edits import (
    EDIT_ORDER,
    filter_accepted,
    invalid_period_reasons,
    is_kind,
    add_reject_reason,
    get_saves_after_last_delete,
)
from floorstats.operators.lookups import join_lookup
from floorstats.operators.order_statistics import with_row_numbers
from floorstats.operators.pools import get_pools_as_of
from floorstats.rules import RULES, Rules
from floorstats.sources import schemas

STAFF_DETAILS = (
    "national_id",
    "full_name",
    "business_unit",
    "cost_center",
    "job_role",
    "pool_share",
    "active_flag",
)
EVALUATION_KEY = ("staff_id", *BONUS_PERIOD_KEY)


def validate_staff_edits(edits: DataFrame) -> DataFrame:
    reasons = {
        "unknown_kind": ~is_kind("save", "delete"),
        "missing_name": is_kind("save") & F.isnull("full_name"),
        "missing_staff_id": is_kind("delete") & F.isnull("staff_id"),
    }
    return add_reject_reason(edits, reasons)


def assign_staff_ids(edits: DataFrame, all_edits: DataFrame) -> DataFrame:
    """Assign IDs in edit order to distinct saves without a ``staff_id`` and flag them ``is_new``.

    New IDs start above the maximum in ``all_edits``, so the IDs of deleted staff are never reused.
    """
    max_id = all_edits.agg(F.max("staff_id")).first()[0] or 0
    numbered_edits = with_row_numbers(
        edits.filter(F.isnull("staff_id")), EDIT_ORDER, "staff_id"
    )
    new_staff_edits = numbered_edits.withColumns(
        {"staff_id": F.col("staff_id") + max_id, "is_new": F.lit(True)}
    )
    existing_staff_edits = edits.filter(F.isnotnull("staff_id")).withColumn(
        "is_new", F.lit(False)
    )
    return existing_staff_edits.unionByName(new_staff_edits)


def staff_list(edits: DataFrame) -> DataFrame:
    """Return current details and creation time for staff whose latest edit is a save.

    ``edits`` must already have staff IDs assigned.
    """
    latest_details = F.max_by(F.struct(*STAFF_DETAILS), F.struct(*EDIT_ORDER)).alias(
        "last"
    )
    current_staff = (
        get_saves_after_last_delete(edits, "staff_id")
        .groupBy("staff_id")
        .agg(
            latest_details,
            F.bool_or("is_new").alias("is_new"),
            F.min("edited_at").alias("created_at"),
        )
    )
    return current_staff.select("staff_id", "last.*", "is_new", "created_at")


def replay_staff_edits(edits: DataFrame) -> DataFrame:
    """Rebuild the staff list from the full history of unvalidated edits."""
    return staff_list(
        assign_staff_ids(filter_accepted(validate_staff_edits(edits)).distinct(), edits)
    )


def staff_standing(edits: DataFrame) -> DataFrame:
    """Return the current ``is_listed`` flag and latest deletion time for each ``staff_id``."""
    return edits.groupBy("staff_id").agg(
        F.max_by(is_kind("save"), F.struct(*EDIT_ORDER)).alias("is_listed"),
        F.max(F.when(is_kind("delete"), F.col("edited_at"))).alias("deleted_at"),
    )


def validate_evaluation_edits(
    edits: DataFrame, staff_status: DataFrame | None = None
) -> DataFrame:
    """Validate each edit's key and, if ``staff_status`` is given, the staff member's eligibility."""
    validated = add_reject_reason(
        edits, {**invalid_period_reasons(), "missing_staff_id": F.isnull("staff_id")}
    )
    if staff_status is None:
        return validated
    reasons = {
        "unknown_staff": ~F.col("is_listed").eqNullSafe(True),
        "staff_deleted_since": F.col("edited_at") <= F.col("deleted_at"),
    }
    return add_reject_reason(
        join_lookup(validated, staff_status, ["staff_id"]), reasons
    ).select(validated.columns)


def filter_after_last_delete(edits: DataFrame, staff_status: DataFrame) -> DataFrame:
    """Keep evaluation edits made after the staff member's latest deletion, if there is one."""
    joined = join_lookup(edits, staff_status, ["staff_id"])
    return joined.filter("deleted_at IS NULL OR edited_at > deleted_at").select(
        edits.columns
    )


def evaluations(
    edits: DataFrame, pool_edits: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return the latest evaluation per staff member and month, with the pool as of that edit."""
    defaults = schemas.DEFAULTS["evaluation_edits"]
    latest_edits = edits.groupBy(*EVALUATION_KEY).agg(
        *extreme_row_fields(F.max, *EDIT_ORDER, *defaults),
        F.min("edited_at").alias("created_at"),
    )
    cols_with_defaults = {
        name: F.coalesce(name, F.lit(default).cast(edits.schema[name].dataType))
        for name, default in defaults.items()
    }
    pools = get_pools_as_of(edits, pool_edits, rules)
    return (
        latest_edits.withColumns(cols_with_defaults)
        .join(pools, [*BONUS_PERIOD_KEY, "edited_at"], "left")
        .select(
            *EVALUATION_KEY,
            "compliance",
            "deduction",
            "gift_eligible",
            F.col("gift").alias("gift_applied"),
            coalesce_zero("pool").cast("decimal(18,2)").alias("pool_applied"),
            F.col("edited_at").alias("updated_at"),
            "created_at",
        )
    )


def summarize_deleted_evaluations(
    edits: DataFrame, staff_status: DataFrame
) -> DataFrame:
    """Summarize distinct cascade-deleted evaluation edits per staff member and month."""
    deleted_staff = staff_status.filter(F.isnotnull("deleted_at"))
    return (
        join_lookup(edits, deleted_staff, ["staff_id"], "inner")
        .filter(F.col("edited_at") <= F.col("deleted_at"))
        .dropDuplicates(["edit_id"])
        .groupBy(*EVALUATION_KEY, "deleted_at")
        .agg(
            F.count("*").alias("edits_lost"),
            F.max_by("edit_id", F.struct(*EDIT_ORDER)).alias("last_edit_id"),
            F.bool_or("is_listed").alias("person_restored"),
        )
    )
