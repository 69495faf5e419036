"""Test BPE encoding against tiktoken and a naive implementation, and check lossless round trips."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from floorstats.llm import bpe, queries
from floorstats.llm.merge_tree import NO_TOKEN, PairRanks, merge_many, merge_one
from tests.llm.corpora import EDGE_CASE_ROWS, sorted_rows, generate_text

TINY_VOCAB = [
    *(bytes([byte]) for byte in range(256)),
    *b"aa ab aaa ba abab aab bb".split(),
]
TINY_PAIR_RANKS = PairRanks(bpe.Vocabulary.of(TINY_VOCAB).merges)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **options).encode_ordinary


def naive_bpe_encode(piece: bytes) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while True:
        pairs = enumerate(a + b for a, b in zip(parts, parts[1:]))
        if not (
            ranked := [
                (TINY_VOCAB.index(pair), i) for i, pair in pairs if pair in TINY_VOCAB
            ]
        ):
            return [TINY_VOCAB.index(part) for part in parts]
        _, i = min(ranked)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@settings(deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=16).map(str.encode), min_size=1))
def test_single_and_batch_merge_pick_leftmost_lowest_rank_pair(pieces):
    expected = [naive_bpe_encode(piece) for piece in pieces]
    assert [merge_one(piece, TINY_PAIR_RANKS) for piece in pieces] == expected
    padded = np.array([[*piece, *[NO_TOKEN] * (16 - len(piece))] for piece in pieces])
    assert [
        row[row != NO_TOKEN].tolist() for row in merge_many(padded, TINY_PAIR_RANKS)
    ] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x24F) | st.sampled_from("' \n漢😀　st"))
    )
)
def test_encoding_matches_tiktoken_on_arbitrary_text(encoder, library, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [library(text) for text in texts]


def test_encodes_long_pieces_and_special_strings(encoder, library):
    long_piece = generate_text(1, 3000).replace(" ", "")
    texts = [long_piece[:n] for n in (4, 5, 63, 64, 65, 128, None)]
    texts += [
        "=" * 999,
        " " * 70 + "a",
        "<|endoftext|>",
        "I'LL we'll 12345\x1c \x85 \n\n",
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library(text) for text in texts
    ]


def test_query_matches_tiktoken(spark, corpus_dir, corpus, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := library(text)),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in corpus.items()
    ]
    assert sorted_rows(
        queries.bpe_round_trip(spark, corpus_dir).collect()
    ) == sorted_rows(expected)


def test_edge_case_rows_round_trip(odd_docs, no_docs, vocabulary, library):
    rows = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.token_ids == library(row.text or "") and row.n_tokens == len(
            row.token_ids
        )
        assert row.decoded == (row.text or "").encode() and row.fields == "mine"
    assert bpe.encode(no_docs, vocabulary).isEmpty()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [64, 65], [-1], [64, None], [len(vocabulary.tokens)]]
    df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in bpe.decode(df, vocabulary).collect()]
    assert decoded == [b"", b"", b"ab", None, None, None]
