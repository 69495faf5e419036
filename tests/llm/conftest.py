"""Shared corpus fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return edge-case documents with null metadata and extra columns with conflicting names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
