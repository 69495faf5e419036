"""Test the corpus pipeline stages in isolation and end to end."""

import pytest

import corpus_pipeline
from floorstats.llm import bpe
from floorstats.llm.decontamination import flag_contaminated
from floorstats.llm.licenses import scan_licenses
from floorstats.llm.quality import RULES, apply_cascade
from tests.llm.corpora import collect_by_doc_id, documents, generate_text

STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_ITEM = generate_text(100, 25)
# Synthetic test data; this is not a real credential.
PASSWORD = "password: hunter2hunter2"
TEXTS = {
    1: generate_text(1),
    2: "too short",
    3: generate_text(1),
    4: f"{generate_text(1)} and more",
    5: f"{generate_text(5)} {BENCHMARK_ITEM}",
    6: f"{generate_text(6)} {PASSWORD} end",
    7: None,
    8: generate_text(8),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("pipeline")
    metadata_exprs = (
        "'en' AS lang",
        "'web' AS source",
        "CAST(length(text) AS bigint) AS n_chars",
    )
    docs = documents(spark, [*TEXTS.items(), (8, TEXTS[8])]).selectExpr(
        "*", *metadata_exprs
    )
    docs.write.parquet(f"{path}/documents.parquet")
    documents(spark, [BENCHMARK_ITEM]).toDF("item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    result = bpe.decode(corpus_pipeline.run(spark, folder), bpe.load_vocabulary())
    assert result.count() == 3
    texts = {
        doc_id: row.decoded.decode()
        for doc_id, row in collect_by_doc_id(result).items()
    }
    assert texts == {1: TEXTS[1], 6: f"{generate_text(6)} [SECRET] end", 8: TEXTS[8]}
    assert all(
        row.n_chars == len(texts[doc_id])
        for doc_id, row in collect_by_doc_id(result).items()
    )


def test_cli_reports_row_count_per_stage(spark, folder, tmp_path, capsys):
    corpus_pipeline.main([folder, str(tmp_path)])
    lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [(stage, int(n_rows)) for stage, n_rows, _ in lines] == list(
        zip(STAGES, [7, 4, 3, 3, 3])
    )


@pytest.mark.parametrize("stage, n_rows", list(zip(STAGES, [6, 11, 13, 13, 13])))
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, stage, n_rows
):
    run_stage = STAGES[stage]
    result = run_stage(spark, odd_docs, folder)
    assert len(result.collect()) == n_rows
    assert result.dtypes == odd_docs.dtypes or stage == "bpe_encoding"
    assert run_stage(spark, no_docs, folder).isEmpty()


def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, folder, odd_docs, capsys
):
    flag_contaminated(
        odd_docs, spark.read.parquet(f"{folder}/benchmark.parquet")
    ).explain()
    apply_cascade(odd_docs, RULES).explain()
    scan_licenses(odd_docs).explain()
    plans = capsys.readouterr().out
    assert not [
        node for node in ("Python", "Arrow", "Cartesian", "NestedLoop") if node in plans
    ]
