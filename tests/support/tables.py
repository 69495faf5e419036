"""Build small input tables from Python values without starting Python workers."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from floorstats.sources.schemas import INPUTS

_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, treating missing dict keys as null.

    ``schema`` is DDL or the name of an input table. Dates, timestamps and decimals may be strings.
    """
    fields = re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", INPUTS.get(schema, schema))
    column_names = [field[0] for field in fields]
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(column_names) for record in records)
    columns = {}
    for name, dtype, precision, scale in fields:
        parse = _TEXT_PARSERS.get(dtype, str)
        values = (record.get(name) for record in records)
        arrow_type = (
            pa.decimal128(int(precision), int(scale)) if precision else _TYPES[dtype]
        )
        parsed = [parse(value) if isinstance(value, str) else value for value in values]
        columns[name] = pa.array(parsed, arrow_type)
    return pa.table(columns)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUTS.get(schema, schema)
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(INPUTS)
    for name in INPUTS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting dates, timestamps and decimals to strings."""

    def normalize_value(value):
        return str(value) if isinstance(value, (date, Decimal)) else value

    rows = [
        tuple(map(normalize_value, row)) for row in df.select(*columns or "*").collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
