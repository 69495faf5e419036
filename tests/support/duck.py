"""Run reference SQL on the input tables in DuckDB to cross-check Spark results."""

from functools import cache

import duckdb
import pandas as pd
import pytest

from floorstats.plans.catalog import load_sql_statements
from floorstats.sources.schemas import INPUTS

STATEMENTS = load_sql_statements()

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@cache
def connection(folder: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in INPUTS:
        conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return conn


def run_named_statement(folder: str, name: str) -> pd.DataFrame:
    """Run one of the library's SQL statements and return the result as a pandas DataFrame."""
    return connection(folder).sql(STATEMENTS[name]).df()


def assert_matches_sql(
    dtypes: list[tuple[str, str]], rows: list, folder: str, sql: str
) -> None:
    """Assert that a Spark result matches a SQL query's schema and rows, ignoring row order."""
    expected = connection(folder).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert dtypes == list(zip(expected.columns, expected_types))
    assert _sorted_rows(rows) == [
        _with_tolerance(row) for row in _sorted_rows(expected.fetchall())
    ]


def _sorted_rows(rows) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=non_float_sort_key)


def _with_tolerance(row: tuple) -> tuple:
    return tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
