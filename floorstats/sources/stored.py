"""Versioned Parquet tables with atomic commits.

Spark cannot update Parquet in place, and an interrupted overwrite leaves a mix of old and new
rows. Each commit therefore writes to a new directory under ``data/``, then publishes a manifest
under ``versions/`` listing the directories in each partition. Unaffected partitions are not
rewritten, and a DataFrame keeps reading the version it was created from. Files that a run writes
and later supersedes are deleted after a grace period. Each table supports one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorstats.functions.clock import week_start
from floorstats.functions.days import DateRanges
from floorstats.sources.folder import Folder
from floorstats.sources.leftovers import GRACE_PERIOD, GarbageCollector
from floorstats.sources.scratch import materialize

_PARTITION = "part"
_WHOLE_TABLE = "all"
_VERSIONS_PER_FOLDER = 250
_OPEN_FILES = 64

# Once a partition has this many directories in a tier, they are compacted into one in the next.
# Write amplification and directories per partition thus grow logarithmically with the appends.
TIER_SIZE = 10


@dataclass(frozen=True)
class _Version:
    number: int = 0
    partitions: dict[str, list[str]] = field(default_factory=dict)
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        range_start = self.number - self.number % _VERSIONS_PER_FOLDER
        return f"versions/from-{range_start:012d}/{self.number:012d}.json"

    @property
    def used_names(self) -> set[str]:
        return {self.file_name}.union(*self.partitions.values())

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        return [
            folder
            for name, folders in sorted(self.partitions.items())
            if partitions is None or name in partitions
            for folder in folders
        ]


def _tier(folder: str) -> int:
    """Parse the tier (number of compactions) from a commit directory named ``<id>+<tier>``."""
    return int(folder.split("/")[1].partition("+")[2] or 0)


def _with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Enable concurrent partition writers, so a task sorts only if it hits the open file limit.

    The setting is session-wide, so the DataFrame is bound to a cloned session to isolate it.
    """
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        cloned_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES)
        return cloned_session.table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


class StoredTable:
    """A table with a declared schema and key, optionally partitioned by an expression."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
        grace: timedelta = GRACE_PERIOD,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._partition = partition
        self._folder = Folder(spark, path)
        self._leftovers = GarbageCollector(self._folder, grace)
        self.path = self._folder.path

    def version(self) -> int:
        """Return the current version number, which increases with each commit."""
        return self._current().number

    def partitions(self) -> list[str]:
        return sorted(self._current().partitions)

    def properties(self) -> dict[str, str]:
        """Return the table properties committed with the current version."""
        return self._current().properties

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data directories for the given partitions (all by default)."""
        return [
            f"{self.path}/{folder}" for folder in self._current().folders(partitions)
        ]

    def superseded_paths(self) -> list[str]:
        """Return paths unreferenced by the current version, safe to delete while no job runs."""
        referenced_paths = self._current().used_names
        paths = (
            f"{root}/{folder}/{name}"
            for root in ("data", "versions")
            for folder in self._folder.names_in(root)
            for name in self._folder.names_in(f"{root}/{folder}")
        )
        return [f"{self.path}/{path}" for path in paths if path not in referenced_paths]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._read(self._current().folders(partitions))

    def files_for(self, rows: DataFrame) -> int:
        """Count the files that writing ``rows`` without ``rebalance`` would produce."""
        partition = F.lit(_WHOLE_TABLE) if self._partition is None else self._partition
        return rows.select(F.spark_partition_id(), partition).distinct().count()

    def append(
        self,
        rows: DataFrame,
        properties: Mapping[str, str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append rows and compact any full tiers.

        Disable ``rebalance`` if each task writes to few partitions. This skips the shuffle and
        sort, so rows are stored in input order.
        """
        self._commit(self._current(), rows, (), properties, rebalance=rebalance)
        while full_tiers := self._full_tiers():
            tier, folders = min(full_tiers.items())
            self._commit(self._current(), self._read(folders), folders, tier=tier + 1)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        properties: Mapping[str, str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Atomically drop the given partitions (all by default) and append ``rows``."""
        current = self._current()
        self._commit(
            current, rows, current.folders(partitions), properties, rebalance=rebalance
        )

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Update table properties without changing data. An empty value unsets the property."""
        self._commit(self._current(), None, (), properties)

    def merge(self, rows: DataFrame, affected_keys: DataFrame) -> None:
        """Upsert ``rows`` and delete any other stored rows matching ``affected_keys``.

        ``affected_keys`` is evaluated twice and must include every key in ``rows``.
        """
        keys = affected_keys.select(self.key)
        partitions = self._partitions_holding(keys)
        unchanged_df = self.read(partitions).join(keys, self.key, "left_anti")
        self.replace(unchanged_df.unionByName(self._conform(rows)), partitions)

    def delete(self, rows: DataFrame) -> None:
        """Delete stored rows whose keys appear in ``rows``."""
        keys = materialize(rows.select(self.key))
        if not keys.isEmpty():
            self.merge(self.read(partitions=()), keys)

    def insert_missing(self, rows: DataFrame) -> None:
        """Append only rows with new keys, making the insert idempotent."""
        if partitions := self._partitions_holding(rows):
            # An anti join must shuffle or broadcast its right side, so filter that side first.
            existing_df = self.read(partitions).join(rows, self.key, "left_semi")
            rows = rows.join(existing_df, self.key, "left_anti")
        self.append(rows)

    def compact(self, most_folders: int = 1) -> None:
        """Compact partitions that span more than ``most_folders`` directories."""
        partitions = self._current().partitions
        fragmented = [
            name for name, folders in partitions.items() if len(folders) > most_folders
        ]
        if fragmented:
            self.replace(self.read(fragmented), fragmented)

    def _partitions_holding(self, keys: DataFrame) -> list[str]:
        """Return the partitions that may contain the given keys."""
        return self.partitions()

    def _current(self) -> _Version:
        for folder in reversed(self._folder.names_in("versions")):
            for name in reversed(self._folder.names_in(f"versions/{folder}")):
                if name.endswith(".json"):
                    manifest_json = self._folder.read_text(f"versions/{folder}/{name}")
                    return _Version(**json.loads(manifest_json))
        return _Version()

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._conform(self.spark.range(0).select()).limit(0)
        paths = (f"{self.path}/{folder}" for folder in folders)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _full_tiers(self) -> dict[int, list[str]]:
        full_tiers: dict[int, list[str]] = {}
        for folders in self._current().partitions.values():
            tier_counts = Counter(map(_tier, folders))
            for folder in folders:
                if tier_counts[_tier(folder)] >= TIER_SIZE:
                    full_tiers.setdefault(_tier(folder), []).append(folder)
        return full_tiers

    def _commit(
        self,
        current: _Version,
        rows: DataFrame | None,
        removed: Collection[str],
        properties: Mapping[str, str] | None = None,
        tier: int = 0,
        rebalance: bool = True,
    ) -> None:
        """Commit a version replacing the ``removed`` directories with ``rows``, skipping no-ops."""
        added, removed = (
            {} if rows is None else self._write(rows, tier, rebalance)
        ), set(removed)
        partitions: dict[str, list[str]] = {}
        for name, folders in (*current.partitions.items(), *added.items()):
            if active_folders := [
                folder for folder in folders if folder not in removed
            ]:
                partitions.setdefault(name, []).extend(active_folders)
        merged_properties = {**current.properties, **(properties or {})}
        new_properties = {
            key: value for key, value in merged_properties.items() if value
        }
        if (partitions, new_properties) == (current.partitions, current.properties):
            self._leftovers.retire(())
            return
        version = _Version(current.number + 1, partitions, new_properties)
        self._folder.publish_text(version.file_name, json.dumps(asdict(version)))
        self._leftovers.made([version.file_name])
        self._leftovers.retire(current.used_names - version.used_names)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema, filling missing columns with nulls."""
        return rows.to(self.schema)

    def _write(
        self, rows: DataFrame, tier: int, rebalance: bool
    ) -> dict[str, list[str]]:
        """Write rows to a new commit directory and return each partition's subdirectory."""
        commit_dir = f"data/{uuid.uuid4().hex}+{tier}"
        rows = self._conform(rows)
        if self._partition is None:
            rows = rows.withColumn(_PARTITION, F.lit(_WHOLE_TABLE))
        else:
            rows = rows.withColumn(_PARTITION, self._partition)
            if rebalance:
                # Rebalancing coalesces small partitions and splits skewed ones across tasks.
                rows = rows.hint("rebalance", _PARTITION)
                rows = rows.sortWithinPartitions(_PARTITION, *self.key)
            else:
                rows = _with_concurrent_writers(rows)
        rows.write.partitionBy(_PARTITION).parquet(
            f"{self.path}/{commit_dir}", compression="zstd"
        )
        names = self._folder.names_in(commit_dir)
        if names:
            self._leftovers.made(
                (f"{commit_dir}/{name}" for name in names), parent=commit_dir
            )
        else:
            self._folder.remove(commit_dir)
        return {
            name.removeprefix(f"{_PARTITION}="): [f"{commit_dir}/{name}"]
            for name in names
        }


class WeeklyTable(StoredTable):
    """A time-series table partitioned by the week of a date or timestamp.

    ``day`` is a column name or SQL expression and must never be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        day: str,
        grace: timedelta = GRACE_PERIOD,
    ):
        super().__init__(
            spark, path, schema, key, week_start(F.expr(day).cast("date")), grace
        )
        self.day = day

    def days_in(self, rows: DataFrame) -> DateRanges:
        return DateRanges.found_in(rows, F.expr(self.day))

    def on(self, days: DateRanges) -> Column:
        return days.cover(self.day)

    def weeks_touching(self, days: DateRanges) -> list[str]:
        weeks = days.whole_weeks()
        return [name for name in self.partitions() if date.fromisoformat(name) in weeks]

    def read_days(self, days: DateRanges) -> DataFrame:
        """Read rows for the given days, pruning the partitions of other weeks."""
        return self.read(self.weeks_touching(days)).filter(self.on(days))

    def replace_days(
        self,
        rows: DataFrame,
        days: DateRanges,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the given days with ``rows``."""
        weeks = self.weeks_touching(days)
        unchanged_df = self.read(weeks).filter(~self.on(days))
        self.replace(unchanged_df.unionByName(self._conform(rows)), weeks, properties)

    def merge(self, rows: DataFrame, affected_keys: DataFrame) -> None:
        """Merge rows, limiting the anti join to affected days when ``day`` is part of the key."""
        if self.day not in self.key or not self.partitions():
            super().merge(rows, affected_keys)
            return
        keys = affected_keys.select(self.key)
        days = self.days_in(keys)
        unchanged_df = self.read_days(days).join(keys, self.key, "left_anti")
        self.replace_days(unchanged_df.unionByName(self._conform(rows)), days)

    def _partitions_holding(self, keys: DataFrame) -> list[str]:
        if not self.partitions():
            return []
        dated_df = (
            keys
            if self.day in self.key
            else self.read().join(keys, self.key, "left_semi")
        )
        return self.weeks_touching(self.days_in(dated_df))


class SummaryTable(StoredTable):
    """A merge-on-read table of partial aggregates, reduced to one row per key by ``summary``.

    Updates are appends, so their cost depends only on the incoming rows. Keys are hash-partitioned
    into independently compacted buckets, and a lookup reads only the buckets for its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        summary: Sequence[Column],
        buckets: int,
        grace: timedelta = GRACE_PERIOD,
    ):
        super().__init__(
            spark, path, schema, [key], F.pmod(F.xxhash64(key), buckets), grace
        )
        self._summary = summary

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the aggregated rows for the given keys. ``keys`` is evaluated twice."""
        partial_aggs = super()._read(
            self._current().folders(self._partitions_holding(keys))
        )
        return self._combined(partial_aggs.join(keys, self.key, "left_semi"))

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self._combined(super()._read(folders))

    def _combined(self, partial_aggs: DataFrame) -> DataFrame:
        return (
            partial_aggs.groupBy(self.key).agg(*self._summary).select(self.schema.names)
        )

    def _partitions_holding(self, keys: DataFrame) -> list[str]:
        return [
            str(bucket)
            for (bucket,) in keys.select(self._partition).distinct().collect()
        ]
