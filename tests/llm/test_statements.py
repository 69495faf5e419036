"""Test that reports match their reference SQL, where available, and survive losing all executors."""

import pytest

from floorstats.llm import queries
from floorstats.plans.catalog import load_sql_statements
from tests.support.duck import assert_matches_sql, connection
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize("name", ["near_duplicates", "quality_verdicts"])
def test_report_matches_reference_sql(spark, corpus_dir, name):
    connection(corpus_dir).read_parquet(f"{corpus_dir}/documents.parquet").create_view(
        "documents"
    )
    result = getattr(queries, name)(spark, corpus_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(
        result.dtypes,
        result.collect(),
        corpus_dir,
        load_sql_statements(queries.__package__)[name],
    )


@pytest.mark.parametrize("name", ["language_model_scores", "repeated_strings"])
def test_report_with_intermediate_tables_recomputes_after_executor_loss(
    spark, corpus_dir, name
):
    result = getattr(queries, name)(spark, corpus_dir)
    expected = result.toPandas().set_index("doc_id").sort_index().round(6)
    simulate_executor_loss(spark)
    assert result.toPandas().set_index("doc_id").sort_index().round(6).equals(expected)
