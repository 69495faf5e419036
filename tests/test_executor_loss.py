"""Tests that query results can be recomputed after executor loss."""

import pytest

from floorstats.plans.catalog import discover_queries
from tests.support.duck import STATEMENTS, assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks, as if every executor had been replaced."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    ["bonus_ranking", "check_references", "read_scan_exports", "resolve_alias_chains"],
)
def test_query_with_intermediate_tables_recovers_from_executor_loss(
    spark, awkward_dir, name
):
    result_df = discover_queries()[name](spark, awkward_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(
        result_df.dtypes, result_df.collect(), awkward_dir, STATEMENTS[name]
    )
