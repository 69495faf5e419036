"""Schema evolution for extracts written when a table had fewer columns."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorstats.functions.clock import audit_timestamp
from floorstats.sources import schemas
from floorstats.sources.inputs import union_by_name


def apply_defaults(
    extract: DataFrame, table: str, now: datetime | None = None
) -> DataFrame:
    """Conform an extract to a table's schema, matching columns by name.

    Missing columns are filled with their defaults; nulls in existing columns are preserved. If
    ``now`` is given, the result also includes ``created_at``, which defaults to ``now``.
    """
    defaults = schemas.DEFAULTS.get(table, {})
    source_columns = {name.lower() for name in extract.columns}
    columns = []
    for field in StructType.fromDDL(schemas.INPUTS[table]):
        value = (
            F.col(field.name)
            if field.name in source_columns
            else F.lit(defaults.get(field.name))
        )
        columns.append(value.cast(field.dataType).alias(field.name))
    if now is not None:
        columns.append(
            "created_at"
            if "created_at" in source_columns
            else audit_timestamp(now).alias("created_at")
        )
    return extract.select(columns)


def read_extracts(
    spark: SparkSession, table: str, paths: Mapping[str, str]
) -> DataFrame:
    """Read and union one Parquet extract per layout, tagging each row with its ``layout``."""
    return union_by_name(
        *(
            apply_defaults(spark.read.parquet(path), table).withColumn(
                "layout", F.lit(layout)
            )
            for layout, path in paths.items()
        )
    )
