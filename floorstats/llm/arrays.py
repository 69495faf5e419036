"""Arrow and NumPy helpers for processing batches of text on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``target_size`` by at most their last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // target_size
    boundaries = [*np.flatnonzero(run_starts(chunk_ids)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def text_chunks(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Yield consecutive chunks of roughly ``target_bytes``. ``texts`` must not contain nulls."""
    return (
        texts[rows]
        for rows in chunk_slices(pc.binary_length(texts).to_numpy(), target_bytes)
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Returns all words and the count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    return words.filter(is_word), np.bincount(text_indices, minlength=len(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
