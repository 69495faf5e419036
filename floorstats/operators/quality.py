"""Data-quality checks. Each returns the violations, so that one bad row never fails a job."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.functions.columns import ColumnOrName, as_column
from floorstats.operators.lookups import join_lookup

ERROR = "error"
WARNING = "warning"


class Domain(NamedTuple):
    """A constraint on a column's values, and the severity of a violation. Nulls always pass."""

    allowed: Column
    severity: str


def find_missing_values(
    rows: DataFrame, row_id: str, required: Mapping[str, Column]
) -> DataFrame:
    """Return ``row_id`` and ``column_name`` for each null whose ``required`` condition holds."""
    null_checks = {
        name: is_required & F.isnull(name) for name, is_required in required.items()
    }
    return _find_violations(rows, F.col(row_id).alias("row_id"), null_checks)


def find_domain_violations(
    rows: DataFrame, row_key: str, domains: Mapping[str, Domain]
) -> DataFrame:
    """Return ``row_key``, ``column_name`` and ``severity`` for each out-of-domain value."""
    domain_checks = {name: ~domain.allowed for name, domain in domains.items()}
    severities = F.create_map(
        *(
            F.lit(item)
            for name, domain in domains.items()
            for item in (name, domain.severity)
        )
    )
    violations = _find_violations(
        rows, _cast_to_string(row_key, "row_key"), domain_checks
    )
    return violations.withColumn("severity", severities[F.col("column_name")])


def find_duplicate_keys(
    rows: DataFrame, rule: str, key: Sequence[str], row_key: Column | None = None
) -> DataFrame:
    """Return duplicate keys, reported as the ``row_key`` aggregate if given, else the key values.

    Rows with a null in any key column are ignored.
    """
    display_key = F.concat_ws("|", *key) if row_key is None else row_key
    counts = (
        rows.dropna(subset=list(key))
        .groupBy(*key)
        .agg(_cast_to_string(display_key, "row_key"), F.count("*").alias("copies"))
    )
    return counts.filter(F.col("copies") > 1).select(
        F.lit(rule).alias("rule"), "row_key", "copies"
    )


def find_orphan_rows(
    rows: DataFrame, parents: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose foreign key contains no nulls and has no match in ``parents``."""
    return join_lookup(
        rows.dropna(subset=list(key)), parents.select(*key), key, "left_anti"
    )


def format_reference_violations(
    rows: DataFrame, rule: str, row_key: str, foreign_key: ColumnOrName
) -> DataFrame:
    """Format violating rows as a report of the rule, row key and referenced value."""
    return rows.select(
        F.lit(rule).alias("rule"),
        _cast_to_string(row_key, "row_key"),
        _cast_to_string(foreign_key, "points_at"),
    )


def _cast_to_string(value: ColumnOrName, name: str) -> Column:
    return as_column(value).cast("string").alias(name)


def _find_violations(
    rows: DataFrame, id_col: Column, checks: Mapping[str, Column]
) -> DataFrame:
    """Return a row per input row and failing column. Filter pushdown skips clean row groups."""
    has_violation = F.lit(False)
    for check in checks.values():
        has_violation = has_violation | check
    failed_cols = F.array_compact(
        F.array(*(F.when(check, name) for name, check in checks.items()))
    )
    return rows.filter(has_violation).select(
        id_col, F.explode(failed_cols).alias("column_name")
    )
