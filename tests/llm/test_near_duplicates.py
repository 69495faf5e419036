"""Test near-duplicate groups against brute force, and b-bit MinHash against Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from floorstats.llm import near_duplicates, queries
from floorstats.llm.minhash import MinHash
from floorstats.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    sorted_rows,
    generate_text,
    split_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts: dict[int, str], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if 5 * min_size >= 4 * max_size
            else 0
        )
        if overlap and 100 * overlap >= 80 * (min_size + max_size - overlap):
            min_id, max_id = sorted((components[a], components[b]))
            components = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in components.items()
            }
    return sorted_rows(
        (i, len(shingle_sets[i]), components[i], components[i] == i)
        for i in shingle_sets
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    result = queries.near_duplicates(spark, corpus_dir)
    assert result.dtypes[1:] == [
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert sorted_rows(result.collect()) == brute_force_duplicate_groups(corpus, 4)


def test_grouping_is_transitive_and_threshold_is_inclusive(spark):
    words = generate_text(1, 400).split()
    chain = [" ".join(words[i : i + 104]) for i in range(0, 200, 10)]
    other_words = generate_text(2, 200).split()
    at_threshold = " ".join(other_words[:84])
    below_threshold = " ".join(other_words[21:104])
    texts = [
        *reversed(chain),
        " ".join(other_words[:104]),
        at_threshold,
        below_threshold,
        "A b",
        "a\tB",
        "É",
        "é",
    ]
    result = near_duplicate_groups(documents(spark, texts))
    assert sorted_rows(result.collect()) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 5
    )
    rows = collect_by_doc_id(result)
    assert [rows[i].component_id for i in (19, 21, 22, 24, 26)] == [0, 20, 22, 23, 26]


@pytest.mark.parametrize("crowd", [1, near_duplicates.CROWD, 1000])
def test_finds_duplicate_pairs_that_match_no_pivot(spark, monkeypatch, crowd):
    # Single-row LSH bands put nearly all of these loosely related texts into the same few buckets.
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 7)
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    variants = [
        apply_random_edits(generate_text(3, 300), 12, seed) for seed in range(30)
    ]
    group = [apply_random_edits(variants[-1], 1, seed) for seed in range(100, 140)]
    texts = [
        *variants,
        *group,
        *(apply_random_edits(text, 2, 99) for text in variants[10:]),
    ]
    config = SimilarityConfig(minhash=MinHash(bands=24, rows=1, bits=8))
    result = near_duplicate_groups(documents(spark, texts), config)
    assert sorted_rows(result.collect()) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 5
    )


def test_regrouping_limits_candidate_pairs_for_large_groups(spark, monkeypatch):
    base_text = generate_text(4, 150)
    original_confirmed = near_duplicates._confirmed
    pair_counts = []

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    texts = [
        base_text,
        *(apply_random_edits(base_text, 1 + seed % 6, seed) for seed in range(400)),
    ]
    result = near_duplicate_groups(documents(spark, texts))
    assert sorted_rows(result.collect()) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 5
    )
    monkeypatch.setattr(near_duplicates, "CROWD", len(texts))
    near_duplicate_groups(documents(spark, texts))
    _, pairs_with_regrouping, _, pairs_without_regrouping = pair_counts
    assert (
        pairs_with_regrouping < 5 * len(texts)
        and pairs_without_regrouping > 10 * pairs_with_regrouping
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 500, 800, 1000])
def test_similarity_estimate_corrects_for_random_collisions(bits, shared):
    minhash = MinHash(bits=bits)
    n_exclusive = (1000 - shared) // 2
    unions = np.random.default_rng(shared).integers(0, 1 << 64, (60, 1000), np.uint64)
    sides = (unions[:, : shared + n_exclusive], unions[:, n_exclusive:])
    left, right = (minhash.pack(minhash.minima(list(side))) for side in sides)
    estimates = minhash.similarity(left, right)
    assert left.nbytes == 60 * minhash.size * bits // 8
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.02)
    assert estimates.min() >= minhash.least_estimate(shared / 1000)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert sorted_rows(
        (row.doc_id, row.component_id, row.kept) for row in rows
    ) == sorted_rows(
        [
            *((i, i, True) for i in (1, 2, 3, 4, 5, 6, 7, 7, 9, None, None, None)),
            (8, 7, False),
        ]
    )
    shingle_counts = {row.doc_id: row.n_shingles for row in rows}
    assert [shingle_counts[i] for i in (1, 2, 3, 4, 6)] == [0, 0, 0, 1, 29_996]
    assert near_duplicate_groups(no_docs).isEmpty()


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_docs = drop_near_duplicates(odd_docs)
    assert deduplicated_docs.dtypes == odd_docs.dtypes
    expected = [(i,) for i in (1, 2, 3, 4, 5, 6, 7, 9, None, None, None)]
    assert sorted_rows(deduplicated_docs.select("doc_id").collect()) == sorted_rows(
        expected
    )
