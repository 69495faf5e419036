"""Test suffix arrays and repeated substring removal against brute-force implementations."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from floorstats.llm import queries
from floorstats.llm.anchors import split_segments
from floorstats.llm.arrays import sizes_to_offsets
from floorstats.llm.repeats import ShardingConfig, remove_repeats
from floorstats.llm.suffix_array import (
    compute_lcp_array,
    flag_shared_keys,
    suffix_array,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, generate_text

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"\0" * 9, b"abc" * 30])
).map(b"".join)


def brute_force_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + length])
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        removed_mask = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                removed_mask[i : i + length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False)).reshape(-1, 2).tolist()
        )
        results.append(
            (spans, np.frombuffer(data, np.uint8)[~removed_mask[:-1]].tobytes())
        )
    return results


def outcome(df) -> list[tuple[list, bytes]]:
    return [
        ([list(span) for span in row.removed], bytes(row.kept_bytes))
        for row in df.collect()
    ]


@settings(deadline=None)
@given(repetitive_bytes, st.integers(1, 300))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    order, ranks = suffix_array(data)
    suffixes = sorted(text[i:] for i in range(len(text)))
    assert [text[i:] for i in order] == suffixes
    lcp_lengths = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert compute_lcp_array(data, order, ranks, limit).tolist() == [
        min(n, limit) for n in lcp_lengths
    ]


@settings(deadline=None)
@given(st.lists(st.sets(st.binary(min_size=1, max_size=1), min_size=1), min_size=1))
def test_flags_keys_shared_across_sorted_runs(key_sets):
    runs = [
        np.frombuffer(b"".join(b"k" + key for key in sorted(keys)), "S2")
        for keys in key_sets
    ]
    key_counts = Counter(key for keys in key_sets for key in keys)
    assert flag_shared_keys(runs).tolist() == [
        key_counts[k] > 1 for keys in key_sets for k in sorted(keys)
    ]


@settings(deadline=None)
@given(st.lists(repetitive_bytes, max_size=4), st.sampled_from([8, 9, 40, 200]))
@example([b"\0a", b"abc" * 30], 40)
@example([b"ab" * 20_000, b"ab" * 101], 200)
def test_duplicate_windows_share_anchor_with_multiple_segments(texts, length):
    offsets = sizes_to_offsets(np.array([len(text) for text in texts], int))
    segments = split_segments(np.frombuffer(b"".join(texts), np.uint8), offsets, length)
    windows = [
        (texts[text_index][i : i + length], anchor)
        for text_index, start, count, anchor in zip(*segments)
        for i in range(start, start + count)
    ]
    expected_windows = [
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    ]
    assert [window for window, _ in windows] == expected_windows
    for _, occurrences in groupby(sorted(windows), lambda pair: pair[0]):
        anchors = [anchor for _, anchor in occurrences]
        assert len(set(anchors)) == 1
        assert len(anchors) == 1 or np.count_nonzero(segments.anchor == anchors[0]) > 1


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), ShardingConfig(pieces=8, pieces_of_anchor=2)]
)
def test_remove_repeats_matches_brute_force_regardless_of_sharding(spark, sharding):
    rng = random.Random(1)
    passage = generate_text(0, 200).replace("u", "ü")
    slice_bounds = [sorted(rng.sample(range(len(passage)), 2)) for _ in range(25)]
    at_threshold = generate_text(50)[:200]
    below_threshold = generate_text(51)[:199]
    texts = [
        *(
            f"{generate_text(k + 1, 9)}{passage[a:b]}{generate_text(-k - 99, 9)}"
            for k, (a, b) in enumerate(slice_bounds)
        ),
        *(
            f"1{at_threshold}2",
            f"3{at_threshold}4",
            f"1{below_threshold}2",
            f"3{below_threshold}4",
        ),
        *("a" * 200, "b" * 201, "xy" * 3000, generate_text(52, 40) * 2),
        *(generate_text(53)[:150], generate_text(53)[150:300], generate_text(53)[:300]),
    ]
    result = remove_repeats(documents(spark, texts), sharding=sharding)
    assert outcome(result.orderBy("doc_id")) == brute_force_repeats(texts, 200)


def test_repeated_strings_query_matches_brute_force(spark, corpus_dir, corpus):
    sizes = [len(text.encode()) for text in corpus.values()]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (spans, kept_bytes) in zip(
            corpus, sizes, brute_force_repeats(corpus.values(), 200)
        )
    ]
    assert sorted_rows(
        queries.repeated_strings(spark, corpus_dir).collect()
    ) == sorted_rows(expected)


def test_handles_edge_case_inputs(odd_docs, no_docs):
    result = remove_repeats(odd_docs)
    assert result.columns == [*odd_docs.columns, "kept_bytes"]
    assert sorted(outcome(result)) == sorted(
        brute_force_repeats([text for _, text in EDGE_CASE_ROWS], 200)
    )
    assert remove_repeats(no_docs).isEmpty()
    with pytest.raises(ValueError):
        remove_repeats(odd_docs, length=7)
