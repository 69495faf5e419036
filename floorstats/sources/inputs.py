"""Readers for the input tables."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorstats.rules import SCAN_KINDS
from floorstats.sources import schemas


@dataclass(frozen=True)
class Inputs:
    """A folder with one Parquet file or directory per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.INPUTS[table]).parquet(self.path(table))

    def exact_log(self) -> DataFrame:
        """Read the manual log, with integer or fractional pallet counts as two-place decimals."""
        return self.spark.read.schema(schemas.EXACT_LOG).parquet(
            self.path("manual_log")
        )

    def scans(self, kinds: tuple[str, ...] = SCAN_KINDS) -> DataFrame:
        """Read the scan tables as one DataFrame with a ``kind`` column."""
        return combine_scans({kind: self[f"{kind}_moves"] for kind in kinds})


def combine_scans(scans_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Union scan tables or streams, adding a ``kind`` column to identify the source."""
    return union_by_name(
        *(df.withColumn("kind", F.lit(kind)) for kind, df in scans_by_kind.items())
    )


def file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return the options for a streaming file source.

    ``maxFileAge`` is raised because by default Spark ignores files a week older than the newest.
    """
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
