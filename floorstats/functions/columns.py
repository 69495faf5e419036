"""General helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition. Null conditions do not match."""
    result = F.lit(otherwise).cast("string")
    for label, condition in reversed(list(cases.items())):
        result = F.when(condition, label).otherwise(result)
    return result


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace nulls with zero, using a ``tinyint`` literal to avoid widening the column type."""
    return F.coalesce(column, F.lit(0).cast("tinyint"))


def fill_nulls_with_zero(column_names: Iterable[str]) -> list[Column]:
    """Return the given columns with nulls replaced by zero."""
    return [coalesce_zero(name).alias(name) for name in column_names]


def sum_columns(column_names: Iterable[str]) -> list[Column]:
    """Sum each column under its original name, returning zero instead of null."""
    return [coalesce_zero(F.sum(name)).alias(name) for name in column_names]
