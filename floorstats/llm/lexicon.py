"""Count corpus tokens and map them to the fixed set of symbols that a language model predicts.

A token is a word or an end-of-text marker, identified by a 64-bit hash. Its class is derived from
its last two bytes, which are a strong signal of language and part of speech. The most frequent
tokens in a class get dedicated symbols. The rest are hashed into shared symbols by their first two
bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.llm.arrays import (
    to_byte_buffer,
    hash_strings,
    split_lowercase_words,
    mix64,
    text_chunks,
)
from floorstats.llm.corpus import checkpoint_and_cleanup, text_or_empty

CHUNK_BYTES = 2 << 20


class Tokens(NamedTuple):
    """Dictionary-encoded texts.

    ``sequence`` indexes into the distinct tokens, and ``lengths`` holds each text's token count.
    """

    sequence: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    shared_symbols: np.ndarray


def _shared_per_class(width: int) -> int:
    return max(width // 4, 1)


def tokenize(texts: pa.Array, width: int) -> Tokens:
    """Split each text into lowercase words and append a newline as the end-of-text token."""
    words, n_words = split_lowercase_words(texts)
    encoded = words.dictionary_encode()
    distinct = pa.concat_arrays([encoded.dictionary, pa.array(["\n"], words.type)])
    sequence = np.insert(
        encoded.indices.to_numpy(), np.cumsum(n_words), len(distinct) - 1
    )

    data, offsets = to_byte_buffer(distinct)
    first_pos = offsets[:-1]
    last_pos = offsets[1:] - 1

    def hash_byte_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (mix64(data[left].astype(np.uint64) << 8 | data[right]) >> 32).astype(
            np.int32
        )

    classes = hash_byte_pairs(np.maximum(last_pos - 1, first_pos), last_pos) % width
    members = hash_byte_pairs(
        first_pos, np.minimum(first_pos + 1, last_pos)
    ) % _shared_per_class(width)
    return Tokens(
        sequence, n_words + 1, hash_strings(distinct), classes * width + members
    )


def count_tokens(docs: DataFrame, width: int) -> DataFrame:
    """Return each distinct ``token`` with its shared ``symbol`` and its ``count``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch[0], CHUNK_BYTES):
                tokens = tokenize(texts, width)
                keys = {
                    "token": tokens.hashes.view(np.int64),
                    "symbol": tokens.shared_symbols,
                }
                yield pa.record_batch({**keys, "count": np.bincount(tokens.sequence)})

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_batches, "token bigint, symbol int, count bigint"
    )
    return checkpoint_and_cleanup(
        partial_counts.groupBy("token", "symbol").agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class FrequentVocabulary:
    """A bounded vocabulary of frequent tokens, with totals over the whole corpus.

    ``masses`` holds the sum of add-one smoothed token counts for each symbol. One extra pseudocount
    represents all unknown tokens, giving them the same probability within a symbol as in a unigram
    model with add-one smoothing.
    """

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    least_count: int
    masses: np.ndarray
    n_tokens: int
    n_distinct: int


def shortlist(counts: DataFrame, width: int, max_size: int) -> FrequentVocabulary:
    """Build the vocabulary using the lowest count cutoff that keeps at most ``max_size`` tokens."""
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .toArrow()
        .sort_by("count")
    )
    count_values, tokens_per_count = (column.to_numpy() for column in histogram.columns)
    exceeds_max_size = np.cumsum(tokens_per_count[::-1])[::-1] > max_size
    min_count = int(count_values[exceeds_max_size].max(initial=0)) + 1

    frequent = counts.filter(F.col("count") >= min_count).toArrow()
    hashes, shared_symbols, frequencies = (
        column.to_numpy() for column in frequent.columns
    )
    order = np.lexsort((hashes, -frequencies, shared_symbols // width))
    hashes = hashes[order]
    shared_symbols = shared_symbols[order]
    frequencies = frequencies[order]
    classes = shared_symbols // width
    members = (
        np.arange(len(classes))
        - np.searchsorted(classes, classes)
        + _shared_per_class(width)
    )
    symbols = np.where(
        members < width, classes * width + members, shared_symbols
    ).astype(np.int32)

    masses = np.zeros(width * width)
    for symbol, mass in (
        counts.groupBy("symbol").agg(F.sum(F.col("count") + 1)).collect()
    ):
        masses[symbol] = mass
    np.subtract.at(masses, shared_symbols, frequencies + 1)
    np.add.at(masses, symbols, frequencies + 1)
    masses = masses.reshape(width, width)
    masses[:, : _shared_per_class(width)] += 1
    totals = int(count_values @ tokens_per_count), int(tokens_per_count.sum())
    # Give unused symbols a small positive mass to avoid log(0).
    masses = np.maximum(masses, 1e-6)
    return FrequentVocabulary(
        hashes.view(np.uint64), frequencies, symbols, min_count, masses, *totals
    )
