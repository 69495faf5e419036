"""Downloadable CSV export of the per-worker daily breakdown."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from floorstats.sources.folder import Folder
from floorstats.sources.state import DETAIL_METRICS, WORKER_DAY_LABELS

# Escape quotes by doubling, preserve whitespace and newlines, and write nulls as empty fields.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CURRENT_DIR = "days"


class DetailDownloads:
    """UTF-8 CSV files with headers, partitioned by day at the stable path ``days/day=<date>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.schema = StructType.fromDDL(f"{WORKER_DAY_LABELS}, {DETAIL_METRICS}")
        self._folder = Folder(spark, path)

    def replace(self, df: DataFrame) -> None:
        """Stage a full export, then swap it in. The previous export moves to ``_superseded``."""
        export_id = uuid.uuid4().hex
        by_day = (
            df.to(self.schema)
            .selectExpr("*", "work_day AS day")
            .hint("rebalance", "day")
        )
        writer = by_day.sortWithinPartitions("day", "username").write.partitionBy("day")
        writer.options(**_CSV_OPTIONS).csv(f"{self._folder.path}/_drafts/{export_id}")
        if self._folder.has(_CURRENT_DIR):
            self._folder.make("_superseded")
            self._folder.rename(_CURRENT_DIR, f"_superseded/{export_id}")
        self._folder.rename(f"_drafts/{export_id}", _CURRENT_DIR)

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(**_CSV_OPTIONS)
        return reader.csv(f"{self._folder.path}/{_CURRENT_DIR}").select(
            self.schema.names
        )

    def folders(self) -> list[str]:
        return [
            f"{self._folder.path}/{_CURRENT_DIR}/{partition}"
            for partition in self._folder.names_in(_CURRENT_DIR)
        ]

    def folder_of(self, day: date) -> str | None:
        """Return the partition directory for ``day``, or None if it does not exist."""
        partition_dir = f"{_CURRENT_DIR}/day={day}"
        return (
            f"{self._folder.path}/{partition_dir}"
            if self._folder.has(partition_dir)
            else None
        )
