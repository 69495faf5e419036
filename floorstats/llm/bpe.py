"""Byte-level BPE encoding and decoding with a given rank table.

Texts are pre-tokenized with a regex, and each piece is merged independently in a segment tree (see
``merge_tree``). Pieces are deduplicated within each chunk of roughly a megabyte before merging.
There is no shuffle, and only the fixed-size vocabulary is sent to the executors.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    text_chunks,
)
from floorstats.llm.corpus import text_or_empty, with_struct_fields
from floorstats.llm.merge_tree import NO_TOKEN, PairRanks, merge_many, merge_one

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for RANK_FILE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pieces are bucketed by these maximum lengths and merged in batches of about _STEP_BYTES.
_TREE_SIZES = (4, 8, 16, 32, 64)
_STEP_BYTES = 1 << 15
_CHUNK_BYTES = 1_500_000


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, all valid pair merges, and the pre-tokenization regex."""

    tokens: pa.Array
    merges: np.ndarray
    pattern: str

    @staticmethod
    def of(tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        merge_table = np.array(merges, np.int64).reshape(-1, 3)
        return Vocabulary(pa.array(tokens, pa.binary()), merge_table, pattern)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        token_bytes = to_list_array(
            self.tokens.take(ids.flatten()), pc.list_value_length(ids).to_numpy()
        )
        return pc.binary_join(token_bytes, b"")


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load ``<base64 token> <rank>`` lines, by default from ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
    rank_file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    lines = (line.split() for line in rank_file.read_bytes().splitlines() if line)
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    return Vocabulary.of(
        [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))], pattern
    )


class Encoder:
    """Per-task BPE encoder that holds the lookup tables for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self._pattern = regex.compile(vocabulary.pattern)
        self._pairs = PairRanks(vocabulary.merges)
        self._byte_ids = self._whole_ids(
            pa.array([bytes([byte]) for byte in range(256)])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces_by_text = [self._pieces_of(text.as_py()) for text in texts]
        pieces = pa.concat_arrays(
            [self._pieces_of(""), *pieces_by_text]
        ).dictionary_encode()
        piece_tokens = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        piece_offsets = sizes_to_offsets(
            np.array([len(text_pieces) for text_pieces in pieces_by_text])
        )
        return pa.ListArray.from_arrays(
            piece_tokens.offsets.take(piece_offsets), piece_tokens.values
        )

    def _pieces_of(self, text: str) -> pa.Array:
        return pa.array(self._pattern.findall(text, concurrent=False), pa.binary())

    def _whole_ids(self, pieces: pa.Array) -> np.ndarray:
        return pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        tokens = self._byte_ids[data]

        # A piece found in the vocabulary is one token, even if no merge sequence would produce it.
        exact_match_ids = self._whole_ids(pieces)
        is_encoded = exact_match_ids != NO_TOKEN
        tokens[concat_ranges(starts[is_encoded], lengths[is_encoded])] = NO_TOKEN
        tokens[starts[is_encoded]] = exact_match_ids[is_encoded]

        for size in _TREE_SIZES:
            bucket = np.flatnonzero(~is_encoded & (lengths <= size))
            is_encoded[bucket] = True
            for batch_start in range(0, len(bucket), _STEP_BYTES // size):
                batch = bucket[batch_start : batch_start + _STEP_BYTES // size]
                mask = np.arange(size) < lengths[batch, None]
                positions = concat_ranges(starts[batch], lengths[batch])
                padded = np.full(mask.shape, NO_TOKEN)
                padded[mask] = tokens[positions]
                tokens[positions] = merge_many(padded, self._pairs)[mask]
        for start, length in zip(starts[~is_encoded], lengths[~is_encoded]):
            merged = merge_one(tokens[start : start + length].tolist(), self._pairs)
            tokens[start : start + length] = merged + [NO_TOKEN] * (
                length - len(merged)
            )

        is_token = tokens != NO_TOKEN
        return to_list_array(
            tokens[is_token], np.diff(sizes_to_offsets(is_token)[offsets])
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and ``n_tokens`` columns.

    Special tokens are not recognized. With ``round_trip``, a ``decoded`` column holds the decoded
    bytes. Null or empty text yields no tokens, long texts are never truncated, and rank ties merge
    the leftmost pair first. Duplicate rows are preserved, and other columns pass through unless
    they share a name with an output column. Empty input returns an empty DataFrame.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for texts in text_chunks(batch, _CHUNK_BYTES):
                fields = {"token_ids": encoder.encode(texts)}
                if round_trip:
                    fields["decoded"] = vocabulary.decode(fields["token_ids"])
                yield pa.StructArray.from_arrays(fields.values(), list(fields))

    schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    encoded_df = with_struct_fields(
        docs, F.arrow_udf(encode_batches, schema)(text_or_empty())
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing it if it exists.

    A null array decodes to empty bytes. An array containing a null or out-of-vocabulary id decodes
    to null. The result may not be valid UTF-8, since a token can end mid-character.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    ids = F.coalesce(F.col("token_ids"), F.array())
    validated_ids = F.transform(
        ids, lambda x: F.when(x.between(0, len(vocabulary.tokens) - 1), x)
    )
    return df.withColumn("decoded", F.arrow_udf(decode_batch, "binary")(validated_ids))
