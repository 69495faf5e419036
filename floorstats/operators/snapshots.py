"""Compute the changes a refresh makes to the daily snapshot and daily detail tables.

The tables have different merge rules. The snapshot deletes rows missing from the view and preserves
each row's original name and role. The detail table never deletes rows and overwrites every column.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import audit_timestamp
from floorstats.functions.columns import first_match, fill_nulls_with_zero
from floorstats.functions.days import DateRanges
from floorstats.functions.measures import MEASURES, WORKER_DAY_KEY, round_move_counts
from floorstats.functions.scans import login
from floorstats.rules import ACTIVE
from floorstats.sources.inputs import union_by_name

_METRIC_COLUMNS = (*MEASURES, "effective_hours", "moves_per_hour")
_PRESERVED_COLUMNS = (
    "full_name",
    "job_role",
    "iso_weekday",
    "iso_week",
    "cal_month",
    "cal_year",
)


@dataclass(frozen=True)
class Refresh:
    """Stored rows and the change set that a refresh applies to them.

    ``changes`` has one row per affected worker and day: the values to store, an ``action`` (insert,
    update or delete) and a ``changed`` flag for updates that modify any of the four measures.
    """

    stored: DataFrame
    changes: DataFrame

    def upserted(self) -> DataFrame:
        """Return the inserted and updated rows, whether or not their values changed."""
        return self.changes.filter(F.col("action") != "delete").drop(
            "action", "changed"
        )

    def result(self) -> DataFrame:
        """Return all rows after applying the changes."""
        unaffected = self.stored.join(self.changes, list(WORKER_DAY_KEY), "left_anti")
        return unaffected.unionByName(self.upserted())


def with_computed_at(daily: DataFrame, now: datetime) -> DataFrame:
    return daily.withColumn("computed_at", audit_timestamp(now))


def plan_snapshot_refresh(
    stored: DataFrame,
    view: DataFrame,
    date_ranges: DateRanges,
    now: datetime,
    skip_equal: bool = False,
) -> Refresh:
    """Plan upserts within ``date_ranges`` and deletes, on any date, of rows missing from the view.

    The snapshot stores move counts rounded to integers. With ``skip_equal``, rows with unchanged
    metrics are not updated.
    """
    source = with_computed_at(view, now).withColumns(round_move_counts())
    joined = _pack_values(stored, "old").join(
        _pack_values(source, "new"), list(WORKER_DAY_KEY), "full"
    )
    should_upsert = date_ranges.cover("work_day")
    if skip_equal:
        should_upsert &= _any_column_differs(
            "old", "new", (*_METRIC_COLUMNS, "total_moves", "factor")
        )
    affected = joined.filter(F.isnull("new") | should_upsert)
    return Refresh(stored, _build_changes(affected, stored, _PRESERVED_COLUMNS))


def plan_detail_refresh(
    stored: DataFrame, view: DataFrame, date_ranges: DateRanges, now: datetime
) -> Refresh:
    """Plan upserts of the view's rows within ``date_ranges``, overwriting every column."""
    source = with_computed_at(view.filter(date_ranges.cover("work_day")), now)
    joined = _pack_values(source, "new").join(
        _pack_values(stored, "old"), list(WORKER_DAY_KEY), "left"
    )
    return Refresh(stored, _build_changes(joined, stored, ()))


def count_refresh_changes(**refreshes: Refresh) -> DataFrame:
    """Count changes per named refresh. ``affected`` is the upsert count the refresh reports."""
    rows_before, inserted, updated, deleted = (
        F.count_if(F.col("action") == action)
        for action in ("stored", "insert", "update", "delete")
    )

    def count_changes(target: str, refresh: Refresh) -> DataFrame:
        stored = refresh.stored.select(F.lit("stored").alias("action"))
        return union_by_name(stored, refresh.changes.select("action", "changed")).agg(
            F.lit(target).alias("target"),
            rows_before.alias("rows_before"),
            inserted.alias("inserted"),
            updated.alias("updated"),
            F.count_if("changed").alias("changed"),
            deleted.alias("deleted"),
            (inserted + updated).alias("affected"),
            (rows_before + inserted - deleted).alias("rows_after"),
        )

    return union_by_name(
        *(count_changes(target, refresh) for target, refresh in refreshes.items())
    )


def find_orphans(
    stored: DataFrame, view: DataFrame, workers: DataFrame, date_ranges: DateRanges
) -> DataFrame:
    """Return the stored rows that a refresh of ``date_ranges`` would delete, with the reason."""
    statuses = workers.select(login().alias("username"), "status")
    reason = first_match(
        {
            "worker_deleted": F.isnull("status"),
            "worker_not_active": F.col("status") != ACTIVE,
        },
        otherwise="scans_purged",
    )
    return (
        stored.join(view, list(WORKER_DAY_KEY), "left_anti")
        .join(statuses, "username", "left")
        .select(
            *WORKER_DAY_KEY,
            "total_moves",
            reason.alias("reason"),
            date_ranges.cover("work_day").alias("in_range"),
        )
    )


def detect_drift(snapshot: DataFrame, detail: DataFrame) -> DataFrame:
    """Return worker days where the snapshot and detail tables differ, with the mismatch type."""

    def has_mismatch(*columns: str) -> Column:
        return _any_column_differs("snapshot", "detail", columns)

    difference = first_match(
        {
            "only_snapshot": F.isnull("detail"),
            "only_detail": F.isnull("snapshot"),
            "measures": has_mismatch(*_METRIC_COLUMNS),
            "labels": has_mismatch("full_name", "job_role"),
        }
    )
    joined = _pack_values(snapshot, "snapshot").join(
        _pack_values(detail, "detail"), list(WORKER_DAY_KEY), "full"
    )
    return joined.select(
        *WORKER_DAY_KEY,
        difference.alias("difference"),
        F.col("snapshot.total_moves").cast("bigint").alias("snapshot_moves"),
        F.col("detail.total_moves").cast("bigint").alias("detail_moves"),
        F.col("snapshot.full_name").alias("snapshot_name"),
        F.col("detail.full_name").alias("detail_name"),
    ).filter(F.isnotnull("difference"))


def diff_snapshot_pallets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return worker days inserted, deleted or with changed pallet counts between two snapshots."""
    action = first_match(
        {
            "inserted": F.isnull("old"),
            "deleted": F.isnull("new"),
            "changed": _any_column_differs("old", "new", ("pallets_out", "pallets_in")),
        }
    )
    # Select columns first: Spark cannot prune the fields of a struct that is tested for null.
    report_cols = (*WORKER_DAY_KEY, "pallets_out", "pallets_in", "total_moves")
    old = before.select(*report_cols)
    new = after.select(*report_cols, "moves_per_hour")
    joined = _pack_values(old, "old").join(
        _pack_values(new, "new"), list(WORKER_DAY_KEY), "full"
    )
    return joined.filter(action.isNotNull()).select(
        *WORKER_DAY_KEY,
        action.alias("action"),
        F.col("old.total_moves").alias("moves_before"),
        "new.pallets_out",
        "new.pallets_in",
        "new.total_moves",
        "new.moves_per_hour",
    )


def compute_upload_effect(
    before: DataFrame, after: DataFrame, added_scan_counts: DataFrame
) -> DataFrame:
    """Report how an upload changed each snapshot row and how many scans it added to that row."""
    action = first_match(
        {
            "inserted": F.isnull("old"),
            "deleted": F.isnull("new"),
            "updated": _any_column_differs("old", "new", ("computed_at",)),
        },
        otherwise="kept",
    )
    joined = _pack_values(before, "old").join(
        _pack_values(after, "new"), list(WORKER_DAY_KEY), "full"
    )
    return joined.join(added_scan_counts, list(WORKER_DAY_KEY), "left").select(
        *WORKER_DAY_KEY,
        action.alias("action"),
        F.col("old.total_moves").alias("moves_before"),
        F.col("new.total_moves").alias("moves_after"),
        *fill_nulls_with_zero(["added_scans"]),
    )


def _get_value_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in WORKER_DAY_KEY]


def _pack_values(df: DataFrame, struct_name: str) -> DataFrame:
    """Pack non-key columns into a struct to distinguish a missing row from a row of nulls."""
    return df.select(
        *WORKER_DAY_KEY, F.struct(*_get_value_columns(df)).alias(struct_name)
    )


def _any_column_differs(left: str, right: str, columns: tuple[str, ...]) -> Column:
    return ~F.expr(
        " AND ".join(f"{left}.{name} <=> {right}.{name}" for name in columns)
    )


def _build_changes(
    joined: DataFrame, stored: DataFrame, preserved_cols: tuple[str, ...]
) -> DataFrame:
    def resolve_value(name: str) -> Column:
        new_value = F.col(f"new.{name}")
        return (
            F.when(F.isnull("old"), new_value).otherwise(F.col(f"old.{name}"))
            if name in preserved_cols
            else new_value
        )

    action = first_match(
        {"delete": F.isnull("new"), "insert": F.isnull("old")}, "update"
    )
    return joined.select(
        *WORKER_DAY_KEY,
        *(resolve_value(name).alias(name) for name in _get_value_columns(stored)),
        action.alias("action"),
        ((action == "update") & _any_column_differs("old", "new", MEASURES)).alias(
            "changed"
        ),
    )
