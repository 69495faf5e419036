"""Maintain the worker master: detect new logins, accept or reject them, and apply edits.

Usernames keep their original spelling because aliases reference it, but are matched in uppercase.
Joins in this module use the uppercase form as the ``login`` join key.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import timestamp_ntz_literal
from floorstats.functions.columns import sum_columns, fill_nulls_with_zero
from floorstats.functions.scans import is_box, is_complete, is_dest, login, move_day
from floorstats.functions.summaries import sighting_aggregates
from floorstats.operators.edits import (
    EDIT_ORDER,
    filter_accepted,
    is_kind,
    get_latest_edits,
    add_reject_reason,
    get_saves_after_last_delete,
)
from floorstats.operators.keyed import first_per_key
from floorstats.operators.lookups import join_lookup, prefilter_by_keys
from floorstats.operators.scans import stored_scans
from floorstats.rules import ACTIVE, INACTIVE, PENDING, STATUSES

WORKER_DETAILS = ("national_id", "full_name", "job_role", "equipment", "factor")


def to_master_schema(workers: DataFrame) -> DataFrame:
    """Add the ``last_edit_id`` and ``decision_id`` audit columns as nulls if they are missing."""
    missing_cols = [
        name for name in ("last_edit_id", "decision_id") if name not in workers.columns
    ]
    return workers.withColumns(
        {name: F.lit(None).cast("bigint") for name in missing_cols}
    )


def format_master_report(master: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the report columns from the worker master, with usernames in uppercase."""
    return master.select(
        login().alias("username"), *WORKER_DETAILS, "status", *extra_cols
    )


def summarize_logins(scans: DataFrame) -> DataFrame:
    """Summarize source tables and scan time range per non-empty login, including invalid moves."""
    login_events = scans.filter(is_complete() & (F.col("username") != "")).select(
        login().alias("username"),
        is_box().alias("seen_in_box"),
        is_dest().alias("seen_in_dest"),
        F.col("moved_at").alias("first_scan_at"),
        F.col("moved_at").alias("last_scan_at"),
    )
    return login_events.groupBy("username").agg(*sighting_aggregates())


def find_unknown_logins(seen_logins: DataFrame, workers: DataFrame) -> DataFrame:
    """Return logins not in the master under any status, so rejected ones are not detected again."""
    return seen_logins.join(
        workers.select(login().alias("username")), "username", "left_anti"
    )


def build_pending_registrations(unknown_logins: DataFrame) -> DataFrame:
    """Build pending master rows for unknown logins, preferring ``box_moves`` as the origin."""
    return unknown_logins.select(
        "username",
        F.when(F.col("seen_in_box"), "box_moves")
        .otherwise("dest_moves")
        .alias("origin"),
        F.col("username").alias("full_name"),
        F.lit(PENDING).alias("status"),
        F.lit(1).cast("decimal(3,2)").alias("factor"),
        F.lit(True).alias("active_flag"),
    )


def summarize_pending_scans(
    scans: DataFrame, workers: DataFrame, today: date, lookback_days: int = 30
) -> DataFrame:
    """Summarize each pending worker's recent scans to help decide which role to assign."""
    pending = workers.filter(F.col("status") == PENDING).select(
        login().alias("username")
    )
    start_ts = timestamp_ntz_literal(today - timedelta(lookback_days - 1))
    end_ts = timestamp_ntz_literal(today + timedelta(1))
    recent_scans = scans.filter(
        (F.col("moved_at") >= start_ts) & (F.col("moved_at") < end_ts)
    )
    pending_scans = stored_scans(prefilter_by_keys(recent_scans, pending, [login()]))
    daily_activity = pending_scans.groupBy(login().alias("username"), move_day()).agg(
        F.count_if(is_box()).alias("box_scans"),
        F.count_if(is_dest()).alias("dest_scans"),
        F.max("moved_at").alias("last_scan_at"),
    )
    activity = daily_activity.groupBy("username").agg(
        *sum_columns(["box_scans", "dest_scans"]),
        F.count("*").alias("active_days"),
        F.max("last_scan_at").alias("last_scan_at"),
    )
    return pending.join(activity, "username", "left").select(
        "username",
        *fill_nulls_with_zero(["box_scans", "dest_scans", "active_days"]),
        "last_scan_at",
        pending.agg(F.count("*")).scalar().alias("pending_total"),
    )


def validate_decisions(edits: DataFrame) -> DataFrame:
    """Select and validate accept and reject edits. An accept requires a name and a role."""

    def is_blank(name: str) -> Column:
        return F.isnull(name) | (F.col(name) == "")

    reasons = {
        "missing_username": F.isnull("username"),
        "missing_name": is_kind("accept") & is_blank("full_name"),
        "missing_role": is_kind("accept") & is_blank("job_role"),
    }
    return add_reject_reason(edits.filter(is_kind("accept", "reject")), reasons)


def apply_decisions(workers: DataFrame, validated_decisions: DataFrame) -> DataFrame:
    """Apply the first valid decision for each pending worker to the master."""
    first_decisions = first_per_key(
        _with_login(filter_accepted(validated_decisions)), ["login"], EDIT_ORDER
    )
    joined = _with_login(to_master_schema(workers)).join(
        _pack_edit_struct(first_decisions), "login", "left"
    )
    should_apply = (F.col("status") == PENDING) & F.isnotnull("edit")
    is_accept = F.col("edit.edit_kind") == "accept"
    status_updates = {
        "status": F.when(is_accept, ACTIVE).otherwise(INACTIVE),
        "active_flag": is_accept,
        "decision_id": F.col("edit.edit_id"),
    }
    detail_updates = _overwrite_when(
        should_apply & is_accept, _get_edit_fields(*WORKER_DETAILS)
    )
    return joined.withColumns(
        {**detail_updates, **_overwrite_when(should_apply, status_updates)}
    ).drop("login", "edit")


def reject_unapplied_decisions(
    validated_decisions: DataFrame, updated_master: DataFrame
) -> DataFrame:
    """Add a reject reason to decisions that were not applied to ``updated_master``."""
    workers = updated_master.select(
        login().alias("login"), F.struct("decision_id").alias("worker")
    )
    reasons = {
        "unknown_worker": F.isnull("worker"),
        "not_pending": F.isnull("worker.decision_id"),
        "already_decided": F.col("worker.decision_id") != F.col("edit_id"),
    }
    joined = _with_login(validated_decisions).join(workers, "login", "left")
    return add_reject_reason(joined, reasons).drop("login", "worker")


def validate_worker_edits(edits: DataFrame, aliases: DataFrame) -> DataFrame:
    """Select and validate save and delete edits. A worker with an alias cannot be deleted."""
    aliased_logins = aliases.select(
        login().alias("login"), F.lit(True).alias("has_aliases")
    ).distinct()
    reasons = {
        "missing_username": F.isnull("username"),
        "bad_status": is_kind("save")
        & (F.isnull("status") | ~F.col("status").isin(*STATUSES)),
        "has_aliases": is_kind("delete") & F.col("has_aliases"),
    }
    changes = _with_login(edits.filter(is_kind("save", "delete")))
    return add_reject_reason(
        join_lookup(changes, aliased_logins, ["login"]), reasons
    ).drop("login", "has_aliases")


def get_latest_worker_edits(edits: DataFrame) -> DataFrame:
    """Return the latest save or delete for each login."""
    return get_latest_edits(_with_login(edits), "login").drop("login")


def apply_latest_edits(workers: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Merge one edit per login into the master. A save overwrites all details, even with nulls."""
    joined = _with_login(to_master_schema(workers)).join(
        _pack_edit_struct(_with_login(latest_edits)), "login", "full"
    )
    upsert_values = {
        **_get_edit_fields(*WORKER_DETAILS, "status"),
        "username": F.coalesce("username", "login"),
        "active_flag": F.col("edit.status") != INACTIVE,
        "last_edit_id": F.col("edit.edit_id"),
    }
    remaining = joined.filter(~F.col("edit.edit_kind").eqNullSafe("delete"))
    return remaining.withColumns(
        _overwrite_when(F.isnotnull("edit"), upsert_values)
    ).drop("login", "edit")


def filter_edits_by_logins(edits: DataFrame, login_rows: DataFrame) -> DataFrame:
    logins = _with_login(login_rows).select("login").distinct()
    return join_lookup(_with_login(edits), logins, ["login"], "left_semi").drop("login")


def with_created_at(master: DataFrame, edits: DataFrame) -> DataFrame:
    """Set ``created_at`` and ``created_by`` from each login's first save with no later delete.

    ``edits`` must hold the full history of its logins. Loaded or auto-detected rows keep their
    original timestamp unless they have been deleted at some point.
    """
    first_save = F.min(F.struct(*EDIT_ORDER, "is_anew")).alias("first")
    saves = (
        get_saves_after_last_delete(_with_login(edits), "login")
        .groupBy("login")
        .agg(first_save)
    )
    is_created_by_edit = (
        F.isnull("created_at") | F.isnotnull("created_by") | F.col("first.is_anew")
    )
    audit_values = {
        "created_at": F.col("first.edited_at"),
        "created_by": F.col("first.edit_id"),
    }
    audit_updates = _overwrite_when(
        F.isnotnull("first") & is_created_by_edit, audit_values
    )
    joined = _with_login(master).join(saves, "login", "left")
    return joined.withColumns(audit_updates).drop("login", "first")


def apply_valid_worker_edits(
    workers: DataFrame, edits: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Apply all valid saves and deletes to the worker master."""
    valid_edits = filter_accepted(validate_worker_edits(edits, aliases))
    return apply_latest_edits(workers, get_latest_worker_edits(valid_edits))


def _with_login(df: DataFrame) -> DataFrame:
    return df.withColumn("login", login())


def _pack_edit_struct(edits: DataFrame) -> DataFrame:
    fields = F.struct("edit_id", "edit_kind", *WORKER_DETAILS, "status")
    return edits.select("login", fields.alias("edit"))


def _get_edit_fields(*names: str) -> dict[str, Column]:
    return {name: F.col(f"edit.{name}") for name in names}


def _overwrite_when(
    condition: Column, values: Mapping[str, Column]
) -> dict[str, Column]:
    return {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in values.items()
    }
