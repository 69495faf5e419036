"""Test stage recovery, input lineage validation and cleanup of intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from floorstats.llm.corpus import checkpoint_and_cleanup
from floorstats.llm.staging import run_stages
from tests.llm.corpora import documents


def make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.filter(condition)


FAILING_STAGE = make_filter_stage("assert_true(doc_id < 0) IS NULL")


@pytest.fixture
def folders(spark, tmp_path) -> tuple[str, str]:
    documents(spark, ["a", "b", "c"]).write.parquet(f"{tmp_path}/in/documents.parquet")
    return f"{tmp_path}/in", f"{tmp_path}/out"


def test_resumed_run_skips_completed_stages(spark, folders):
    with pytest.raises(SparkRuntimeException):
        run_stages(
            spark,
            [("first", make_filter_stage("doc_id > 0")), ("second", FAILING_STAGE)],
            *folders,
        )
    stage_results = run_stages(
        spark,
        [("first", FAILING_STAGE), ("second", make_filter_stage("doc_id < 2"))],
        *folders,
    )
    assert [stage_result.rows for stage_result in stage_results] == [2, 1]
    assert spark.read.parquet(stage_results[-1].path).collect() == [(1, "b")]


def test_rejects_existing_output_from_different_input(spark, folders):
    stages = [
        ("first", make_filter_stage("false")),
        ("second", make_filter_stage("true")),
    ]
    assert [
        stage_result.rows for stage_result in run_stages(spark, stages, *folders)
    ] == [0, 0]
    with pytest.raises(ValueError, match="was made from"):
        run_stages(spark, stages[1:], *folders)


def test_deletes_intermediate_tables_after_stage_is_written(spark, folders):
    checkpoint_files = []

    def checkpoint_docs(spark, docs, data_dir):
        checkpointed_df = checkpoint_and_cleanup(docs)
        checkpoint_files.extend(
            Path(urlparse(uri).path) for uri in checkpointed_df.inputFiles()
        )
        return checkpointed_df

    (stage_result,) = run_stages(spark, [("only", checkpoint_docs)], *folders)
    assert spark.read.parquet(stage_result.path).count() == 3
    assert checkpoint_files and not any(file.exists() for file in checkpoint_files)
