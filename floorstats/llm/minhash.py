"""Word shingles and their b-bit MinHash signatures (Li and König, 2010), for batches of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from floorstats.llm.arrays import (
    hash_strings,
    split_lowercase_words,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)

# Number of shingles permuted per block, sized to fit in the CPU cache.
_BLOCK = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words, n_words = split_lowercase_words(texts)
    # Zero-pad each text so that its shingles do not extend into the next one.
    starts = sizes_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    encoded = words.dictionary_encode()
    padded[concat_ranges(starts[:-1], n_words)] = hash_strings(encoded.dictionary)[
        encoded.indices
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(n_words - width + 1, n_words > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


@dataclass(frozen=True)
class MinHash:
    """A b-bit MinHash with ``bands * rows`` minima, each stored as its lowest ``bits`` bits.

    With the defaults, two sets with similarity 0.8 have a 3 in 10 million chance of sharing no
    band, and a signature takes 112 bytes instead of 1,792.
    """

    bands: int = 64
    rows: int = 7
    bits: int = 2

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("bits must be 1, 2, 4 or 8")

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with its minimum under each permutation (uint32 max if empty)."""
        sizes = np.array([len(shingles) for shingles in sets])
        set_ids = np.repeat(np.arange(len(sets)), sizes)
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        seeds = mix64(np.arange(1, self.size + 1, dtype=np.uint64)) >> np.uint64(32)
        multipliers = seeds.astype(np.uint32) | 1
        min_hashes = np.full((len(sets), self.size), np.iinfo(np.uint32).max, np.uint32)
        for offset in range(0, len(values), _BLOCK):
            block, block_set_ids = (
                values[offset : offset + _BLOCK],
                set_ids[offset : offset + _BLOCK],
            )
            starts = np.flatnonzero(run_starts(block_set_ids))
            block_minima = [
                np.minimum.reduceat(block * factor, starts) for factor in multipliers
            ]
            unique_ids = block_set_ids[starts]
            min_hashes[unique_ids] = np.minimum(
                min_hashes[unique_ids], np.transpose(block_minima)
            )
        return min_hashes

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Compute LSH bucket keys by hashing each band's index and its untruncated minima."""
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix64(keys + minima[:, row :: self.rows])
        return keys.view(np.int64)

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words."""
        values_per_word = 64 // self.bits
        # A product's low bits depend on only a few input bits, so rehash the minima first.
        rehashed = mix64(minima.astype(np.uint64)) >> np.uint64(32)
        low_bits = np.pad(
            rehashed % (1 << self.bits), ((0, 0), (0, -self.size % values_per_word))
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return (low_bits.reshape(len(low_bits), -1, values_per_word) << shifts).sum(
            axis=2, dtype=np.uint64
        )

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for random collisions."""
        diff_bits = left ^ right
        for shift in (1, 2, 4):
            if shift < self.bits:
                diff_bits |= diff_bits >> np.uint64(shift)
        low_bit_mask = np.uint64(((1 << 64) - 1) // ((1 << self.bits) - 1))
        n_mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1)
        return 1 - n_mismatches / self.size / (1 - 2.0**-self.bits)

    def least_estimate(self, similarity: float, z_score: float = 5.5) -> float:
        """Return a high-confidence lower bound on the estimate for a pair with this similarity."""
        p_no_collision = 1 - 2.0**-self.bits
        p_mismatch = (1 - similarity) * p_no_collision
        return (
            similarity
            - z_score
            * math.sqrt(p_mismatch * (1 - p_mismatch) / self.size)
            / p_no_collision
        )
