"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a piece of text.

Each leaf stores the rank of the pair starting at its position, with the position in the low bits.
Each internal node stores the minimum of its children, so the root identifies the leftmost pair with
the lowest rank. A merge updates three leaves in O(log n) each: those of the merged token, the
removed right token and the preceding active token.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

_SHIFT = 32
_POSITION = (1 << _SHIFT) - 1
_NO_RANK = (1 << 31) - 1
_NO_PAIR = _NO_RANK << _SHIFT
NO_TOKEN = -1


class PairRanks:
    """Lookup from a pair of adjacent tokens to the merged token id, which is also the merge rank."""

    def __init__(self, merges: np.ndarray):
        """Build the lookup from ``merges``, which has one (left, right, merged) id row per pair."""
        keys = merges[:, 0] << _SHIFT | merges[:, 1]
        self.by_key: Mapping[int, int] = dict(zip(keys.tolist(), merges[:, 2].tolist()))
        self._keys = pd.Index(keys)
        self._ranks = np.append(merges[:, 2], _NO_RANK)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << _SHIFT | right
        return self._ranks[self._keys.get_indexer(keys.ravel())].reshape(keys.shape)


def merge_one(tokens: Sequence[int], pair_ranks: PairRanks) -> list[int]:
    """Apply BPE merges to the single-byte tokens of one piece of any length."""
    size = 1 << len(tokens).bit_length()
    tokens = [*tokens, *[NO_TOKEN] * (size + 1 - len(tokens))]
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))

    def encode_leaf(pos: int) -> int:
        rank = pair_ranks.by_key.get(
            tokens[pos] << _SHIFT | tokens[next_pos[pos]], _NO_RANK
        )
        return rank << _SHIFT | pos

    tree = [_NO_PAIR] * size + [encode_leaf(pos) for pos in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update_leaf(pos: int) -> None:
        node, value = size + pos, encode_leaf(pos)
        while node and tree[node] != value:
            tree[node] = value
            node, value = node >> 1, min(value, tree[node ^ 1])

    while tree[1] < _NO_PAIR:
        pos = tree[1] & _POSITION
        removed = next_pos[pos]
        tokens[pos], tokens[removed] = tree[1] >> _SHIFT, NO_TOKEN
        next_pos[pos] = next_pos[removed]
        prev_pos[next_pos[pos]] = pos
        for changed in (removed, pos, max(prev_pos[pos], 0)):
            update_leaf(changed)
    return [token for token in tokens if token != NO_TOKEN]


def merge_many(padded: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply vectorized BPE merges to a batch of short pieces, using one tree per piece.

    Each row holds one piece's single-byte tokens, padded with ``NO_TOKEN`` to a power-of-two length.
    Positions removed by a merge are also ``NO_TOKEN`` in the result.
    """
    n_pieces, size = padded.shape
    # All arrays use the same row length as the trees, so one offset locates a piece in any of them.
    tokens = np.full((n_pieces, 2 * size), NO_TOKEN, np.int64)
    tokens[:, :size] = padded
    trees = np.full_like(tokens, _NO_PAIR)
    trees[:, size:] = pair_ranks.of(tokens[:, :size], tokens[:, 1 : size + 1]) << _SHIFT
    trees[:, size:] |= np.arange(size)
    level = size // 2
    while level:
        children = trees[:, 2 * level : 4 * level]
        trees[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
        level //= 2

    flat_tokens = tokens.ravel()
    flat_trees = trees.ravel()
    next_pos = np.tile(np.arange(1, 2 * size + 1), n_pieces)
    prev_pos = np.maximum(next_pos - 2, 0)
    offsets = np.arange(n_pieces) * 2 * size
    while len(offsets := offsets[flat_trees[offsets + 1] < _NO_PAIR]):
        root = flat_trees[offsets + 1]
        pos = root & _POSITION
        removed = next_pos[offsets + pos]
        previous = prev_pos[offsets + pos]
        following = next_pos[offsets + removed]
        flat_tokens[offsets + pos], flat_tokens[offsets + removed] = (
            root >> _SHIFT,
            NO_TOKEN,
        )
        next_pos[offsets + pos], prev_pos[offsets + following] = following, pos
        _update_leaves(flat_trees, offsets, size, removed, _NO_PAIR)
        for active in (pos, previous):
            rank = pair_ranks.of(
                flat_tokens[offsets + active],
                flat_tokens[offsets + next_pos[offsets + active]],
            )
            _update_leaves(flat_trees, offsets, size, active, rank << _SHIFT | active)
    return tokens[:, :size]


def _update_leaves(
    flat_trees: np.ndarray,
    offsets: np.ndarray,
    size: int,
    pos: np.ndarray,
    value: np.ndarray | int,
) -> None:
    """Set one leaf in each tree starting at ``offsets`` and propagate the minimum to the root."""
    node = size + pos
    for _ in range(size.bit_length()):
        index = offsets + node
        flat_trees[index] = value
        node = node >> 1
        value = np.minimum(value, flat_trees[index ^ 1])
