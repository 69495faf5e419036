"""Data quality checks on the input tables, and audits of uploaded scans."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorstats.functions.clock import BONUS_PERIOD_KEY
from floorstats.functions.scans import REQUIRED_SCAN_COLUMNS, SCAN_KEY
from floorstats.operators import audits, quality
from floorstats.operators.edits import filter_accepted, is_kind
from floorstats.operators.pools import bonus_pools, validate_pool_edits
from floorstats.operators.quality import ERROR, WARNING, Domain
from floorstats.operators.staff import replay_staff_edits
from floorstats.plans.starting_points import get_current_workers
from floorstats.rules import ACTIVE, SCAN_KINDS, STATUSES
from floorstats.sources.inputs import Inputs, union_by_name

# Per table: (columns required on every row, columns required only on save edits).
_REQUIRED_COLUMNS = {
    "box_moves": (REQUIRED_SCAN_COLUMNS, ()),
    "dest_moves": (REQUIRED_SCAN_COLUMNS, ()),
    "worker_edits": (("username",), ("status",)),
    "staff_edits": ((), ("full_name",)),
    "evaluation_edits": (("staff_id", *BONUS_PERIOD_KEY), ()),
    "pool_edits": (BONUS_PERIOD_KEY, ()),
    "note_edits": (("work_day",), ("note",)),
}


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming rows that are missing a value required by their target table."""
    inputs = Inputs(spark, data_dir)
    violations = {}
    for table, (always, on_save) in _REQUIRED_COLUMNS.items():
        required = dict.fromkeys(always, F.lit(True)) | dict.fromkeys(
            on_save, is_kind("save")
        )
        df = inputs[table]
        violations[table] = quality.find_missing_values(df, df.columns[0], required)
    return _union_table_reports(violations)


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values outside their allowed set (errors) or their documented range (warnings)."""
    status = Domain(F.col("status").isin(*STATUSES), ERROR)
    weekday = Domain(F.col("iso_weekday").between(1, 7), ERROR)
    month = Domain(F.col("bonus_month").between(1, 12), ERROR)
    factor = Domain(F.col("factor").between(Decimal("0.70"), Decimal("1.00")), WARNING)
    share = Domain(F.col("pool_share").between(0, 1), WARNING)
    compliance = Domain(F.col("compliance").between(0, 1), WARNING)
    domains_by_table = {
        "workers": {"status": status, "factor": factor},
        "worker_edits": {"status": status, "factor": factor},
        "shift_schedule": {"iso_weekday": weekday},
        "staff_edits": {"pool_share": share},
        "evaluation_edits": {"bonus_month": month, "compliance": compliance},
        "pool_edits": {"bonus_month": month},
    }
    inputs = Inputs(spark, data_dir)
    violations = {}
    for table, domains in domains_by_table.items():
        df = inputs[table]
        violations[table] = quality.find_domain_violations(df, df.columns[0], domains)
    return _union_table_reports(violations)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate scans, aliases, schedule weekdays and national IDs."""
    inputs = Inputs(spark, data_dir)
    alias_names = inputs["worker_aliases"].select(F.upper("alias_name").alias("name"))
    workers = get_current_workers(inputs)
    staff = replay_staff_edits(inputs["staff_edits"])
    return union_by_name(
        *(
            quality.find_duplicate_keys(
                inputs.scans((kind,)), f"{kind}_scan", SCAN_KEY, F.min("scan_id")
            )
            for kind in SCAN_KINDS
        ),
        quality.find_duplicate_keys(alias_names, "alias_any_case", ["name"]),
        quality.find_duplicate_keys(
            inputs["shift_schedule"], "schedule_weekday", ["iso_weekday"]
        ),
        quality.find_duplicate_keys(workers, "worker_national_id", ["national_id"]),
        quality.find_duplicate_keys(staff, "staff_national_id", ["national_id"]),
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aliases without an active worker, and evaluations without a staff member or pool."""
    inputs = Inputs(spark, data_dir)
    aliases = inputs["worker_aliases"]
    workers = inputs["workers"]
    non_active_aliases = aliases.join(
        workers.filter(F.col("status") != ACTIVE), "username", "left_semi"
    )
    missing_worker = quality.find_orphan_rows(aliases, workers, ["username"])

    evaluations = (
        inputs["evaluation_edits"]
        .select("edit_id", "staff_id", *BONUS_PERIOD_KEY)
        .distinct()
    )
    pools = bonus_pools(filter_accepted(validate_pool_edits(inputs["pool_edits"])))
    missing_staff = quality.find_orphan_rows(
        evaluations, replay_staff_edits(inputs["staff_edits"]), ["staff_id"]
    )
    missing_pool = quality.find_orphan_rows(evaluations, pools, BONUS_PERIOD_KEY)
    return union_by_name(
        quality.format_reference_violations(
            missing_worker, "alias_worker", "alias_name", "username"
        ),
        quality.format_reference_violations(
            non_active_aliases, "alias_not_active", "alias_name", "username"
        ),
        quality.format_reference_violations(
            missing_staff, "evaluation_staff", "edit_id", "staff_id"
        ),
        quality.format_reference_violations(
            missing_pool,
            "evaluation_pool",
            "edit_id",
            F.concat_ws("-", *BONUS_PERIOD_KEY),
        ),
    )


def scan_credit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count credited scans per day, with the excluded scans broken down by reason."""
    inputs = Inputs(spark, data_dir)
    return audits.build_credit_funnel(inputs.scans(), inputs["workers"])


def upload_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the new, duplicate and late scans in each past upload."""
    return audits.summarize_upload_overlap(Inputs(spark, data_dir).scans())


def time_zone_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily scan counts with scanner timestamps interpreted as local time and as UTC."""
    return audits.compare_local_and_utc_counts(Inputs(spark, data_dir).scans())


def log_scan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each client's logged pallets with the labels scanned on the same day."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile_log_with_scans(inputs.scans(), inputs["manual_log"])


def _union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the per-table reports, deduplicating so that a redelivered edit appears once."""
    tagged_reports = (
        df.select(F.lit(table).alias("table_name"), "*")
        for table, df in reports.items()
    )
    return union_by_name(*tagged_reports).distinct()
