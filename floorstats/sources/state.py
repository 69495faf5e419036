"""Tables persisted between job runs under a single state directory."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from floorstats.functions import summaries
from floorstats.functions.clock import BONUS_PERIOD_KEY
from floorstats.functions.scans import SCAN_KEY
from floorstats.sources import schemas
from floorstats.sources.leftovers import GRACE_PERIOD
from floorstats.sources.scratch import scratch_folder
from floorstats.sources.stored import StoredTable, SummaryTable, WeeklyTable

_PERIOD = "bonus_year int, bonus_month int"
_MEASURES = """box_moves bigint, dest_moves bigint, pallets_out bigint, pallets_in bigint,
    total_moves bigint"""
_DAILY_RATE = "effective_hours decimal(5,2), moves_per_hour decimal(18,2)"
_SCAN = f"kind string, {schemas.INPUTS['box_moves']}"
_CREATED = "created_at timestamp_ntz"
_LABEL_BUCKETS = 16

PERIOD_NAME = "%d-%02d"
WORKER_DAY_LABELS = "username string, work_day date, full_name string, job_role string"
DETAIL_METRICS = f"""box_moves bigint, dest_moves bigint, pallets_out decimal(18,2),
    pallets_in decimal(18,2), total_moves decimal(18,2), {_DAILY_RATE}"""


@dataclass(frozen=True)
class EditTables:
    """A form's journal of applied edits and quarantine table of rejected edits."""

    journal: StoredTable
    quarantine: StoredTable


class State:
    """Catalog of stored tables, defining their names, schemas, keys and partitioning.

    Files written and later superseded by this instance are deleted after the ``grace`` period.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = GRACE_PERIOD
    ):
        self.spark = spark
        self.folder = str(folder)
        self._grace = grace

    @classmethod
    def scratch(cls, spark: SparkSession) -> "State":
        """Create an empty state in the shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, "state"))

    def _table(
        self, name: str, schema: str, *key: str, by: Column | None = None
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, key, by, self._grace
        )

    def _by_week(
        self, name: str, schema: str, *key: str, day: str = "work_day"
    ) -> WeeklyTable:
        return WeeklyTable(
            self.spark, f"{self.folder}/{name}", schema, key, day, self._grace
        )

    def _by_period(self, name: str, schema: str, *key: str) -> StoredTable:
        return self._table(
            name,
            schema,
            *BONUS_PERIOD_KEY,
            *key,
            by=F.format_string(PERIOD_NAME, *BONUS_PERIOD_KEY),
        )

    def _summary(
        self,
        name: str,
        schema: str,
        key: str,
        agg_exprs: list[Column],
        num_buckets: int = 1,
    ) -> SummaryTable:
        path = f"{self.folder}/{name}"
        return SummaryTable(
            self.spark, path, schema, key, agg_exprs, num_buckets, self._grace
        )

    def tables(self) -> dict[str, StoredTable]:
        """Return all tables, keyed by directory name."""
        names = (
            name
            for name, attr in vars(State).items()
            if isinstance(attr, cached_property)
        )
        tables = {name: getattr(self, name) for name in names}
        for form in schemas.FORMS:
            edits = self.edits(form)
            tables |= {
                f"applied_{form}": edits.journal,
                f"refused_{form}": edits.quarantine,
            }
        return tables

    def register_views(self) -> None:
        """Register each table's current version as a temporary view with the same name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, which must stay with its output tables."""
        return f"{self.folder}/streams/{name}"

    def edits(self, form: str) -> EditTables:
        """Return the journal and quarantine tables for an edit input such as ``staff_edits``."""
        schema = schemas.INPUTS[form]
        journal_schema = (
            f"{schema}, is_new boolean" if form == "staff_edits" else schema
        )
        return EditTables(
            self._table(f"applied_{form}", journal_schema, "edit_id"),
            self._table(
                f"refused_{form}", f"{schema}, reject_reason string", "edit_id"
            ),
        )

    @cached_property
    def scan_history(self) -> WeeklyTable:
        """Box and destination scans. Each has a ``scan_id``, or a ``line_no`` if read from CSV."""
        schema = f"{_SCAN}, line_no bigint, work_day date, in_shift boolean, is_valid boolean"
        return self._by_week("scan_history", schema, *SCAN_KEY)

    @cached_property
    def refused_scans(self) -> WeeklyTable:
        schema = f"{_SCAN}, reject_reason string"
        key = ("loaded_at", "kind", "scan_id")
        return self._by_week("refused_scans", schema, *key, day="loaded_at")

    @cached_property
    def refused_lines(self) -> StoredTable:
        """Rejected lines, with raw ``text`` if malformed or parsed fields if expired."""
        schema = """load_id bigint, line_no bigint, kind string, file_path string, text string,
            reject_reason string, lpn string, product string, product_owner string, to_loc string,
            from_loc string, moved_at timestamp_ntz, username string, qa_mark string"""
        return self._table("refused_lines", schema, "load_id", "line_no")

    @cached_property
    def refused_files(self) -> StoredTable:
        """Exports whose path identifies no upload, and the raw ``text`` of unparseable receipts."""
        schema = "file_path string, text string, reject_reason string"
        return self._table("refused_files", schema, "file_path", "text")

    @cached_property
    def receipts(self) -> SummaryTable:
        """Upload receipts, deduplicated by keeping the earliest per ``load_id``."""
        agg_exprs = summaries.extreme_row_fields(
            F.min, "loaded_at", "kind", "file_name", "loaded_by"
        )
        return self._summary("receipts", schemas.RECEIPT, "load_id", agg_exprs)

    @cached_property
    def last_additions(self) -> StoredTable:
        """Number of scans appended by the latest upload run, per username and day."""
        schema = "username string, work_day date, added_scans bigint"
        return self._table("last_additions", schema, "username", "work_day")

    @cached_property
    def manual_log(self) -> WeeklyTable:
        """The latest imported log. It has no key; undated rows go in the first weekly partition."""
        day_expr = "coalesce(work_day, DATE'0001-01-01')"
        return self._by_week("manual_log", schemas.EXACT_LOG, day=day_expr)

    @cached_property
    def load_log(self) -> StoredTable:
        schema = f"""{schemas.RECEIPT}, row_count bigint, refused bigint, duplicates bigint,
            inserted bigint, first_day date, last_day date, duration_ms bigint"""
        return self._table("load_log", schema, "load_id")

    @cached_property
    def workers(self) -> StoredTable:
        """Worker master. ``created_by`` is the creating edit's ID, null if loaded or detected."""
        schema = f"""{schemas.INPUTS["workers"]}, last_edit_id bigint, decision_id bigint,
            {_CREATED}, created_by bigint"""
        return self._table("workers", schema, "username")

    @cached_property
    def aliases(self) -> StoredTable:
        schema = f"{schemas.INPUTS['worker_aliases']}, {_CREATED}"
        return self._table("aliases", schema, "alias_name")

    @cached_property
    def refused_aliases(self) -> StoredTable:
        schema = (
            f"edit_id bigint, {schemas.INPUTS['worker_aliases']}, reject_reason string"
        )
        return self._table("refused_aliases", schema, "edit_id")

    @cached_property
    def absence_marks(self) -> StoredTable:
        schema = f"username string, {_PERIOD}, absent boolean, updated_at timestamp_ntz"
        return self._table("absence_marks", schema, "username", *BONUS_PERIOD_KEY)

    @cached_property
    def schedule(self) -> StoredTable:
        return self._table("schedule", schemas.INPUTS["shift_schedule"], "schedule_id")

    @cached_property
    def daily_snapshot(self) -> WeeklyTable:
        schema = f"""{WORKER_DAY_LABELS}, factor decimal(3,2), iso_weekday int, iso_week int,
            cal_month int, cal_year int, {_MEASURES}, {_DAILY_RATE}, computed_at timestamp_ntz"""
        return self._by_week("daily_snapshot", schema, "username", "work_day")

    @cached_property
    def daily_detail(self) -> WeeklyTable:
        schema = f"""{WORKER_DAY_LABELS}, iso_week int, cal_month int, cal_year int,
            {DETAIL_METRICS}, computed_at timestamp_ntz"""
        return self._by_week("daily_detail", schema, "username", "work_day")

    @cached_property
    def weekly_snapshot(self) -> WeeklyTable:
        schema = f"""username string, week_start date, iso_year int, iso_week int, days bigint,
            {_MEASURES}, effective_hours decimal(18,2), moves_per_hour decimal(18,2)"""
        return self._by_week(
            "weekly_snapshot", schema, "username", "week_start", day="week_start"
        )

    @cached_property
    def day_notes(self) -> StoredTable:
        schema = """work_day date, note string, author string, created_at timestamp_ntz,
            updated_at timestamp_ntz"""
        return self._table("day_notes", schema, "work_day")

    @cached_property
    def staff(self) -> StoredTable:
        schema = f"{schemas.STAFF_MEMBER}, is_new boolean, {_CREATED}"
        return self._table("staff", schema, "staff_id")

    @cached_property
    def pools(self) -> StoredTable:
        schema = f"""{_PERIOD}, billed_pallets int, pallet_rate decimal(6,0), pool decimal(12,0),
            created_at timestamp_ntz, updated_at timestamp_ntz"""
        return self._table("pools", schema, *BONUS_PERIOD_KEY)

    @cached_property
    def evaluations(self) -> StoredTable:
        schema = f"""staff_id bigint, {_PERIOD}, compliance decimal(3,2), deduction decimal(12,2),
            gift_eligible boolean, gift_applied decimal(12,2), pool_applied decimal(18,2),
            updated_at timestamp_ntz, {_CREATED}"""
        return self._table("evaluations", schema, "staff_id", *BONUS_PERIOD_KEY)

    @cached_property
    def ranking(self) -> StoredTable:
        schema = f"""{_PERIOD}, username string, full_name string, job_role string, days bigint,
            {_MEASURES}, bonus_rank bigint, run_no int"""
        return self._by_period("ranking", schema, "username")

    @cached_property
    def staff_sheet(self) -> StoredTable:
        schema = f"""staff_id bigint, {_PERIOD}, full_name string, cost_center string,
            pool_share decimal(7,6), evaluated boolean, pool decimal(18,2), compliance decimal(3,2),
            deduction decimal(12,2), gift decimal(12,2), payout decimal(18,2), run_no int"""
        return self._by_period("staff_sheet", schema, "staff_id")

    @cached_property
    def sightings(self) -> SummaryTable:
        schema = """username string, seen_in_box boolean, seen_in_dest boolean,
            first_scan_at timestamp_ntz, last_scan_at timestamp_ntz"""
        return self._summary(
            "sightings", schema, "username", summaries.sighting_aggregates()
        )

    @cached_property
    def counted_keys(self) -> WeeklyTable:
        """Keys of the valid scans already processed by the hourly throughput job."""
        schema = """moved_at timestamp_ntz, kind string, lpn string, from_loc string, to_loc string,
            username string, work_day date"""
        return self._by_week("counted_keys", schema, *SCAN_KEY)

    @cached_property
    def hourly_throughput(self) -> WeeklyTable:
        schema = "hour_start timestamp_ntz, box_moves bigint, dest_moves bigint, logins bigint"
        return self._by_week(
            "hourly_throughput", schema, "hour_start", day="hour_start"
        )

    @cached_property
    def log_mentions(self) -> WeeklyTable:
        """Manual log credits per day, micro-batch and name as entered."""
        schema = """work_day date, batch_id bigint, name string, credits bigint,
            pallets_out decimal(22,2), pallets_in decimal(22,2)"""
        return self._by_week("log_mentions", schema, "work_day", "batch_id", "name")

    @cached_property
    def credited_days(self) -> WeeklyTable:
        schema = """username string, work_day date, credits bigint, pallets_out bigint,
            pallets_in bigint, total_moves bigint, moves_per_hour decimal(18,2)"""
        return self._by_week("credited_days", schema, "username", "work_day")

    @cached_property
    def label_positions(self) -> SummaryTable:
        schema = """lpn string, loc string, moved_at timestamp_ntz, kind string, username string,
            first_seen_at timestamp_ntz, scan_id bigint"""
        agg_exprs = summaries.latest_position()
        return self._summary(
            "label_positions", schema, "lpn", agg_exprs, _LABEL_BUCKETS
        )

    @cached_property
    def label_receipts(self) -> SummaryTable:
        """Each label's earliest box scan."""
        schema = (
            "lpn string, received_at timestamp_ntz, scan_id bigint, receiver string"
        )
        agg_exprs = summaries.earliest_receipt()
        return self._summary("label_receipts", schema, "lpn", agg_exprs, _LABEL_BUCKETS)

    @cached_property
    def label_move_days(self) -> WeeklyTable:
        """First and last forklift move timestamps per label, day and micro-batch."""
        schema = (
            "lpn string, work_day date, first_at timestamp_ntz, last_at timestamp_ntz"
        )
        return self._by_week("label_move_days", schema, "work_day", "lpn")

    @cached_property
    def putaway_alerts(self) -> SummaryTable:
        """Each label's latest alert. Cleared alerts have a null ``due_at``."""
        schema = """lpn string, received_at timestamp_ntz, due_at timestamp_ntz, receiver string,
            revision bigint"""
        agg_exprs = summaries.extreme_row_fields(
            F.max, "revision", "received_at", "due_at", "receiver"
        )
        return self._summary("putaway_alerts", schema, "lpn", agg_exprs, _LABEL_BUCKETS)
