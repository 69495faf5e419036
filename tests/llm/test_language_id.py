"""Test the language ID network's gradients against finite differences, and its held-out accuracy."""

import zlib
from dataclasses import astuple

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from floorstats.llm import queries
from floorstats.llm.byte_cnn import ByteCnn
from floorstats.llm.language_id import TrainingConfig, identify, train
from tests.llm.corpora import SYLLABLES, collect_by_doc_id, documents, generate_text

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": [s[::-1] for s in SYLLABLES],
    "cc": "да не ли по го ру".split(),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(30)
    ]
    rows += [(None, "dd"), ("123", "dd"), (generate_text(1), None)]
    return spark.createDataFrame(rows, "text string, lang string").coalesce(2)


@pytest.fixture(scope="module")
def model(labelled):
    return train(labelled, TrainingConfig(steps=200, sample_windows=300))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    parameters = [
        values.astype(np.float64) for values in astuple(ByteCnn.random(3, rng))
    ]
    network = ByteCnn(*parameters)
    windows = rng.integers(0, 257, (5, 40))
    labels = rng.integers(0, 3, 5)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for values, gradient in zip(parameters, network.gradients(windows, labels)):
        perturbation = rng.normal(0, 1e-7, values.shape) * (
            (values != 0) | (values.ndim == 1)
        )
        loss_before = compute_loss()
        values += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    rows = collect_by_doc_id(queries.predicted_languages(spark, corpus_dir))
    ground_truth = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "lang"]
    ).to_pylist()
    assert len(rows) == len(ground_truth) and all(
        0 <= row.score <= 1 for row in rows.values()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 4 == 2) for i, row in rows.items()
    )
    held_out = [doc for doc in ground_truth if rows[doc["doc_id"]].held_out]
    assert (
        np.mean([rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        >= 0.97
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(1, 2000, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(2, 6000, SYLLABLES_BY_LANGUAGE['bb'])}"
    row = identify(documents(spark, [text]), model).first()
    assert model.languages == ("aa", "bb", "cc")
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.75, abs=0.05))


def test_training_is_partition_independent_and_enforces_language_limit(labelled, model):
    retrained_model = train(
        labelled.repartition(5), TrainingConfig(steps=200, sample_windows=300)
    )
    assert np.array_equal(retrained_model.network.filters, model.network.filters)
    with pytest.raises(ValueError):
        train(labelled, TrainingConfig(most_languages=2))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    rows = identify(odd_docs, model).collect()
    assert len(rows) == 13 and {row.lang for row in rows} == {"en"}
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter
    assert train(odd_docs, TrainingConfig(steps=2)).languages == ("en",)
    unlabelled_model = train(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert {
        row.lang_pred for row in identify(odd_docs, unlabelled_model).collect()
    } == {"und"}
    assert identify(no_docs, train(no_docs)).isEmpty()
