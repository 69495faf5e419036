"""A hashed maximum-entropy model over sequences of symbols, with a class-factored softmax.

There are ``width`` classes of ``width`` symbols each, and a symbol's probability is
P(class) * P(symbol | class) (Goodman, "Classes for Fast Maximum Entropy Training", 2001).
Each factor adds one row of weights per feature to the unigram logits. Rows are indexed by feature
hashing, so the model size is fixed regardless of the number of contexts in the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from floorstats.llm.arrays import mix64, concat_ranges

# Lookback distances for each feature: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_BATCH_SIZE = 1024
_LEARNING_RATE = 0.5
# Pseudo-count added to each row's update count, to damp updates for rare contexts.
_PRIOR_VISITS = 64.0
_MAX_LOGIT = 60.0


@dataclass
class MaxEnt:
    """Maximum-entropy model parameters and optimizer state.

    ``unigram`` has one row of logits per class, plus a final row of class logits. ``visits`` counts
    the updates to each row of ``weights``.
    """

    unigram: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @staticmethod
    def untrained(counts: np.ndarray, rows: int) -> "MaxEnt":
        """Initialize a unigram model from positive counts, given as one row per class."""
        count_table = np.vstack([counts, counts.sum(axis=1)])
        unigram = np.log(count_table / count_table.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        weights = np.zeros((rows, len(counts)), np.float32)
        return MaxEnt(unigram, weights, np.zeros(rows, np.float32))

    @property
    def width(self) -> int:
        return self.weights.shape[1]

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol in sequences of the given lengths."""
        log_probs = np.zeros(len(symbols))
        for batch, rows, unigram_rows, targets in self._factors(symbols, lengths):
            odds = self._odds(rows, unigram_rows)
            normalizers = odds @ np.ones(self.width, np.float32)
            log_probs[batch] += np.log(odds[np.arange(len(targets)), targets]) - np.log(
                normalizers
            )
        return log_probs

    def learn(
        self, symbols: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one epoch of Adagrad over the sequences.

        The softmax gradient is the observed outcome minus the expected one. A single sample from
        the model is an unbiased estimate of the expectation, and updates only two weights per row.
        """
        cumsum_matrix = np.triu(np.ones((self.width, self.width), np.float32))
        # An unpickled array has its own dtype object, which sends add.at down a much slower path.
        flat_weights = self.weights.view(np.float32).ravel()
        visits = self.visits.view(np.float32)
        for _, rows, unigram_rows, targets in self._factors(symbols, lengths):
            cumulative = self._odds(rows, unigram_rows) @ cumsum_matrix
            thresholds = cumulative[:, -1:] * rng.random((len(targets), 1), np.float32)
            samples = (cumulative >= thresholds).argmax(axis=1)
            np.add.at(visits, rows.ravel(), np.float32(1))
            step_sizes = _LEARNING_RATE / np.sqrt(
                visits.take(rows.ravel()) + _PRIOR_VISITS
            )
            np.add.at(flat_weights, (rows * self.width + targets).ravel(), step_sizes)
            np.add.at(flat_weights, (rows * self.width + samples).ravel(), -step_sizes)

    def _odds(self, rows: np.ndarray, unigram_rows: np.ndarray) -> np.ndarray:
        logits = self.unigram.take(unigram_rows, axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)

    def _factors(self, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield (positions, weight rows, unigram rows, targets) for both factors of each batch.

        Batches use strided positions so that each one mixes many sequences.
        """
        contexts = _hash_contexts(symbols, lengths)
        stride = -(-len(symbols) // _BATCH_SIZE)
        for offset in range(stride):
            batch = slice(offset, None, stride)
            classes, members = np.divmod(symbols[batch], self.width)
            hashes = contexts[batch].T.copy()
            for unigram_rows, targets in (
                (np.full_like(classes, self.width), classes),
                (classes, members),
            ):
                row_hashes = mix64(
                    hashes + unigram_rows.astype(np.uint64)
                ) >> np.uint64(32)
                rows = (
                    row_hashes * np.uint64(len(self.weights)) >> np.uint64(32)
                ).view(np.int64)
                yield batch, rows, unigram_rows, targets


def _hash_contexts(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each feature at every position, treating start-of-sequence as an extra symbol."""
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    contexts = np.empty((len(symbols), len(FEATURES)), np.uint64)
    for feature_index, distances in enumerate(FEATURES):
        hashes = mix64(np.array([feature_index + 1], np.uint64))
        for distance in distances:
            lagged_symbols = (np.roll(symbols, distance) + 1) * (positions >= distance)
            hashes = mix64(hashes + lagged_symbols.astype(np.uint64))
        contexts[:, feature_index] = hashes
    return contexts
