"""Audit and reconcile uploaded scans: which were stored, credited or excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.clock import month_start
from floorstats.functions.columns import (
    first_match,
    coalesce_zero,
    sum_columns,
    fill_nulls_with_zero,
)
from floorstats.functions.scans import (
    SCAN_KEY,
    has_locations,
    in_shift,
    is_box,
    is_complete,
    is_dest,
    is_valid_move,
    login,
    move_day,
)
from floorstats.operators.credits import filter_flow_lines, logged_pallet_aggregates
from floorstats.operators.hot_keys import transform_per_key
from floorstats.operators.keyed import first_per_key
from floorstats.operators.scans import lone_row, stored_scans, get_valid_scans
from floorstats.rules import ACTIVE, RULES, Rules
from floorstats.sources.inputs import union_by_name


def build_credit_funnel(
    scans: DataFrame, workers: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Count uploaded rows by kind, day and outcome: the first failed rule, or ``credited``."""
    exclusion_reason = first_match(
        {
            "refused": ~is_complete(),
            "out_of_shift": ~in_shift(rules),
            "invalid_move": ~is_valid_move(rules),
        }
    )
    duplicate_count = F.when(
        is_complete() & has_locations(), F.col("count") - 1
    ).otherwise(0)
    by_login = (
        scans.groupBy(*SCAN_KEY)
        .count()
        .withColumns(
            {"work_day": move_day(), "login": login(), "fault": exclusion_reason}
        )
        .groupBy("kind", "work_day", "login", "fault")
        .agg(
            F.sum(F.col("count") - duplicate_count).alias("originals"),
            F.sum(duplicate_count).alias("copies"),
        )
    )
    status_outcome = first_match(
        {"unknown_user": F.isnull("status"), "not_active": F.col("status") != ACTIVE},
        "credited",
    )
    outcome = F.coalesce("fault", status_outcome)
    outcome_counts = F.create_map(outcome, "originals", F.lit("duplicate"), "copies")
    return (
        by_login.join(workers.select(login().alias("login"), "status"), "login", "left")
        .select("kind", "work_day", F.explode(outcome_counts).alias("outcome", "scans"))
        .filter(F.col("scans") > 0)
        .groupBy("kind", "work_day", "outcome")
        .agg(F.sum("scans").alias("scans"))
    )


def summarize_upload_overlap(scans: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Count the rejected, duplicate, inserted and late-arriving rows in each past upload."""
    upload_key = ("kind", "load_id")
    upload_counts = scans.groupBy(*upload_key).agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count("*").alias("row_count"),
        F.count_if(~is_complete()).alias("refused"),
    )

    def get_first_uploads(df: DataFrame) -> DataFrame:
        arrival = F.min(F.struct("loaded_at", "scan_id")).alias("arrival")
        per_upload = df.groupBy(*SCAN_KEY, lone_row(F.col("scan_id")), "load_id")
        occurrences = per_upload.agg(arrival, F.count("*").alias("copies"))
        return first_per_key(occurrences, (*SCAN_KEY, "lone_row"), ["arrival"])

    delay_days = F.datediff(F.col("arrival.loaded_at").cast("date"), move_day())
    insert_stats = (
        transform_per_key(
            scans.filter(is_complete()), ["lpn", "moved_at"], get_first_uploads
        )
        .groupBy(*upload_key)
        .agg(
            F.sum(F.col("copies") - 1).alias("repeated_in_file"),
            F.count("*").alias("inserted"),
            F.count_if(delay_days > late_after_days).alias("late"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    classified_count = (
        F.col("refused") + coalesce_zero("repeated_in_file") + coalesce_zero("inserted")
    )
    return upload_counts.join(insert_stats, list(upload_key), "left").select(
        *upload_counts.columns,
        *fill_nulls_with_zero(["repeated_in_file"]),
        (F.col("row_count") - classified_count).alias("already_stored"),
        *fill_nulls_with_zero(["inserted", "late"]),
        "max_delay_days",
    )


def compare_local_and_utc_counts(scans: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compare daily scan counts with scanner timestamps interpreted as local time and as UTC."""

    def get_credited_day(timestamp: Column) -> Column:
        return F.when(in_shift(rules, timestamp), timestamp.cast("date"))

    local_timestamp = F.convert_timezone(
        F.lit("UTC"), F.lit(rules.time_zone), "moved_at"
    )
    candidate_days = F.array(
        get_credited_day(F.col("moved_at")), get_credited_day(local_timestamp)
    )
    local_count = F.count_if(F.col("reading") == 0)
    utc_count = F.count_if(F.col("reading") == 1)
    return (
        get_valid_scans(scans, rules)
        .select(
            login().alias("username"),
            F.posexplode(candidate_days).alias("reading", "work_day"),
        )
        .filter(F.isnotnull("work_day"))
        .groupBy("username", "work_day")
        .agg(
            local_count.alias("moves_as_written"),
            utc_count.alias("moves_if_utc"),
            (utc_count - local_count).alias("difference"),
        )
    )


def reconcile_log_with_scans(scans: DataFrame, log: DataFrame) -> DataFrame:
    """Compare logged pallets with distinct scanned labels per client and day."""

    def get_distinct_daily_labels(df: DataFrame) -> DataFrame:
        day = move_day().alias("work_day")
        client = F.upper("product_owner").alias("client")
        return (
            stored_scans(df, "product_owner")
            .select(day, client, "kind", "lpn")
            .distinct()
        )

    scanned = transform_per_key(
        scans.filter(is_complete()), ["lpn"], get_distinct_daily_labels
    ).select(
        "work_day",
        "client",
        is_box().cast("bigint").alias("box_lpns"),
        is_dest().cast("bigint").alias("dest_lpns"),
    )
    logged = (
        filter_flow_lines(log)
        .filter(F.isnotnull("work_day"))
        .groupBy("work_day", F.upper("client").alias("client"))
        .agg(*logged_pallet_aggregates())
    )
    return (
        union_by_name(logged, scanned)
        .groupBy("work_day", "client")
        .agg(*sum_columns(["logged_in", "logged_out", "box_lpns", "dest_lpns"]))
        .withColumn("inbound_gap", F.col("logged_in") - F.col("box_lpns"))
    )


def summarize_loads(
    receipts: DataFrame, lines: DataFrame, history: DataFrame
) -> DataFrame:
    """Count the rejected, inserted and duplicate lines in each upload.

    Inserts are counted from the history table, so the result is the same when a run is retried
    after it has already appended them.
    """
    accepted_day = F.when(F.isnull("reject_reason"), move_day())
    line_stats = lines.groupBy("load_id").agg(
        F.count("*").alias("row_count"),
        F.count("reject_reason").alias("refused"),
        F.min(accepted_day).alias("first_day"),
        F.max(accepted_day).alias("last_day"),
    )
    uploaded_scans = history.filter(F.isnotnull("line_no"))
    insert_counts = uploaded_scans.groupBy("load_id").agg(
        F.count("*").alias("inserted")
    )
    duplicate_count = (
        coalesce_zero("row_count")
        - coalesce_zero("refused")
        - coalesce_zero("inserted")
    )
    return (
        receipts.join(line_stats, "load_id", "left")
        .join(insert_counts, "load_id", "left")
        .select(
            *receipts.columns,
            *fill_nulls_with_zero(["row_count", "refused", "inserted"]),
            duplicate_count.alias("duplicates"),
            "first_day",
            "last_day",
        )
    )


def added_scans(history: DataFrame, receipts: DataFrame) -> DataFrame:
    """Count the stored scans inserted by the given uploads, by login and day."""
    uploaded_scans = history.filter(F.isnotnull("line_no")).withColumn(
        "username", login()
    )
    counts = uploaded_scans.groupBy("load_id", "username", "work_day").count()
    matched_counts = counts.join(receipts, "load_id", "left_semi")
    return matched_counts.groupBy("username", "work_day").agg(
        F.sum("count").alias("added_scans")
    )


def _to_count_rows(
    df: DataFrame, count_col: str, time_col: str = "work_day"
) -> DataFrame:
    return df.select(
        F.col(time_col).cast("date").alias("work_day"), F.lit(1).alias(count_col)
    )


def reconcile_snapshot_with_history(
    snapshot: DataFrame, history: DataFrame, added_counts: DataFrame
) -> DataFrame:
    """Return daily snapshot totals, stored scan counts and the ``added_scans`` among them."""
    stored = _to_count_rows(history, "stored_scans")
    combined = union_by_name(
        snapshot.withColumn("workers", F.lit(1)), stored, added_counts
    )
    metric_cols = [
        "workers",
        "box_moves",
        "dest_moves",
        "total_moves",
        "stored_scans",
        "added_scans",
    ]
    return combined.groupBy("work_day").agg(*sum_columns(metric_cols))


def build_service_report(
    snapshot: DataFrame,
    history: DataFrame,
    rejected_lines: DataFrame,
    new_logins: DataFrame,
    load_log: DataFrame,
) -> DataFrame:
    """Return daily upload service totals: stored data, expired lines, new logins, logged files."""
    counts = (
        _to_count_rows(history, "stored_scans"),
        _to_count_rows(
            rejected_lines.filter("reject_reason = 'expired'"),
            "expired_lines",
            "moved_at",
        ),
        _to_count_rows(new_logins, "new_logins", "first_scan_at"),
        _to_count_rows(load_log, "files_logged", "loaded_at"),
    )
    combined = union_by_name(
        snapshot.select("work_day", F.lit(1).alias("workers"), "total_moves"), *counts
    )
    return combined.groupBy("work_day").agg(*sum_columns(combined.columns[1:]))


def summarize_purge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the scan history before and after a purge, by kind and calendar month."""
    is_retained = F.col("is_kept")
    combined = union_by_name(
        before.withColumn("is_kept", F.lit(False)),
        after.withColumn("is_kept", F.lit(True)),
    )
    return combined.groupBy("kind", month_start("work_day").alias("month_start")).agg(
        F.count_if(~is_retained).alias("scans_before"),
        (F.count_if(~is_retained) - F.count_if(is_retained)).alias("purged"),
        F.count_if(is_retained).alias("kept"),
        F.min(F.when(is_retained, F.col("moved_at"))).alias("oldest_kept"),
    )
