"""A small convolutional classifier for fixed-length byte windows (based on Kim, 2014).

The model embeds bytes, applies convolutions of several widths, max-pools each filter over the
window, and outputs label probabilities through a softmax layer.
"""

from dataclasses import astuple, dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PAD = 256

FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_DIM = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

BATCH_SIZE = 32
_LEARNING_RATE = 0.01


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_length: int
) -> np.ndarray:
    """Extract byte windows plus trailing context for the filters, padded from ``ends`` onward."""
    positions = starts[:, None] + np.arange(window_length + MAX_FILTER_WIDTH - 1)
    windows = data.take(positions, mode="clip").astype(np.int16)
    return np.where(positions < ends[:, None], windows, PAD)


def _filter_mask() -> np.ndarray:
    """Return a mask that zeroes weights beyond each filter's width in the shared weight matrix."""
    offsets = np.repeat(np.arange(MAX_FILTER_WIDTH), EMBEDDING_DIM)
    return offsets[:, None] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)


@dataclass(frozen=True)
class ByteCnn:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @staticmethod
    def random(n_labels: int, rng: np.random.Generator) -> "ByteCnn":
        mask = _filter_mask()
        parameters = (
            rng.normal(0, 0.5, (PAD + 1, EMBEDDING_DIM)),
            rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.1, (mask.shape[1], n_labels)),
            np.zeros(n_labels),
        )
        return ByteCnn(*(param.astype(np.float32) for param in parameters))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape ``(n_windows, n_labels)``."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean cross-entropy loss, in dataclass field order."""
        patches, feature_maps = self._convolve(windows)
        pooled, grad_logits = self._classify(feature_maps.max(axis=0))
        batch_indices = np.arange(len(windows))
        grad_logits[batch_indices, labels] -= 1
        grad_logits /= len(windows)
        grad_pool = grad_logits @ self.output.T * (pooled > 0)

        # Max pooling backpropagates only through each filter's argmax patch.
        max_positions = feature_maps.argmax(axis=0)
        grad_filters = (
            np.einsum(
                "wfp,wf->pf", patches[max_positions, batch_indices[:, None]], grad_pool
            )
            * _filter_mask()
        )
        patch_bytes = windows[
            batch_indices[:, None, None],
            max_positions[:, :, None] + np.arange(MAX_FILTER_WIDTH),
        ]
        grad_patches = grad_pool[:, :, None] * self.filters.T
        flat_indices = patch_bytes[..., None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        grad_embedding = np.bincount(
            flat_indices.ravel(), grad_patches.ravel(), self.embedding.size
        )
        grad_embedding = grad_embedding.reshape(self.embedding.shape)
        return (
            grad_embedding,
            grad_filters,
            grad_pool.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and feature maps, indexed by position and then by window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, MAX_FILTER_WIDTH * EMBEDDING_DIM, axis=1
        )[:, ::EMBEDDING_DIM]
        patches_by_position = patches.transpose(1, 0, 2)
        return patches_by_position, patches_by_position @ self.filters

    def _classify(self, max_responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_responses + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit(windows: np.ndarray, labels: np.ndarray, n_labels: int, steps: int) -> ByteCnn:
    """Train with Adam on random mini-batches, with linear learning rate decay and a fixed seed."""
    rng = np.random.default_rng(0)
    parameters = astuple(ByteCnn.random(n_labels, rng))
    model = ByteCnn(*parameters)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = model.gradients(windows[batch], labels[batch])
        for param, grad, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
