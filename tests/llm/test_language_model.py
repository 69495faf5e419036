"""Test unigram scores against brute force, and that the model is normalised and learns context."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from floorstats.llm import queries
from floorstats.llm.language_model import TrainingConfig, score, train
from floorstats.llm.maxent import MaxEnt
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    sorted_rows,
    generate_text,
    split_words,
)

SMALL_TRAINING_CONFIG = TrainingConfig(
    width=16, hash_bits=12, shortlist_size=50, mixings=2
)


def tokenize(text: str | None) -> list[str | None]:
    return [*split_words(text, lower=True), None]


def unigram_scores(counts: Counter, text: str | None) -> tuple:
    tokens = tokenize(text)
    total = counts.total() + len(counts) + 1
    base_score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(base_score, rel=1e-9),
    )


def test_query_matches_unigram_baseline_and_beats_it_on_held_out_documents(
    spark, corpus_dir, corpus
):
    held_out = {doc_id for doc_id in corpus if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        t for i, text in corpus.items() if i not in held_out for t in tokenize(text)
    )
    rows = collect_by_doc_id(queries.language_model_scores(spark, corpus_dir))
    assert {row.train_tokens for row in rows.values()} == {counts.total()}
    for doc_id, text in corpus.items():
        row = rows[doc_id]
        assert row.held_out == (doc_id in held_out) and -math.inf < row.score < 0
        assert (row.n_tokens, row.n_known, row.base_score) == unigram_scores(
            counts, text
        )
    gains = [rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out]
    assert np.mean(np.array(gains) > 0) > 0.9
    assert sum(gains) / sum(rows[doc_id].n_tokens for doc_id in held_out) > 0.03


def test_probabilities_sum_to_one_and_context_resets_between_sequences():
    rng = np.random.default_rng(1)
    model = MaxEnt.untrained(rng.integers(1, 9, (4, 4)), rows=64)
    model.learn(rng.integers(0, 5, 3000), np.full(30, 100), rng)
    continuations = np.array([[3, 1, 4, last] for last in range(16)])
    log_probs = model.log_probabilities(continuations.ravel(), np.full(16, 4)).reshape(
        16, 4
    )
    assert np.exp(log_probs[:, -1]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[:, :-1], axis=0) == pytest.approx(0, abs=1e-5)


def test_skip_gram_feature_learns_non_adjacent_dependency():
    rng = np.random.default_rng(2)
    sequences = rng.integers(0, 64, (40_000, 4))
    sequences[:, 3] = sequences[:, 0]
    model = MaxEnt.untrained(np.ones((8, 8)), rows=1 << 16)
    model.learn(sequences[500:].ravel(), np.full(39_500, 4), rng)
    log_probs = model.log_probabilities(
        sequences[:500].ravel(), np.full(500, 4)
    ).reshape(500, 4)
    assert (
        np.exp(log_probs[:, 3].mean()) > 0.5 and np.exp(log_probs[:, 2].mean()) < 0.02
    )


def test_word_order_affects_model_score_but_not_unigram_score(spark):
    phrases = [generate_text(seed, 5) for seed in range(8)]
    texts = [
        " ".join(random.Random(seed).choices(phrases, k=20)) for seed in range(101)
    ]
    model = train(documents(spark, texts[1:]), SMALL_TRAINING_CONFIG)
    reversed_text = " ".join(reversed(texts[0].split()))
    rows = collect_by_doc_id(score(documents(spark, [texts[0], reversed_text]), model))
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[0].base_score / 2 and rows[1].score < rows[1].base_score


def test_handles_edge_case_rows_and_tokens_outside_shortlist(odd_docs):
    model = train(odd_docs.filter("doc_id IS NOT NULL"), SMALL_TRAINING_CONFIG)
    assert 0 < len(model.shortlist.hashes) <= SMALL_TRAINING_CONFIG.shortlist_size
    counts = Counter(
        token for doc_id, text in EDGE_CASE_ROWS if doc_id for token in tokenize(text)
    )
    actual = score(odd_docs, model).drop("score").collect()
    assert sorted_rows(actual) == sorted_rows(
        (i, *unigram_scores(counts, text)) for i, text in EDGE_CASE_ROWS
    )


def test_training_on_empty_input_yields_empty_vocabulary(odd_docs, no_docs):
    model = train(no_docs, SMALL_TRAINING_CONFIG)
    for row in score(odd_docs, model).collect():
        assert (row.n_known, row.base_score) == (0, 0) and math.isfinite(row.score)
    assert score(no_docs, model).isEmpty()
