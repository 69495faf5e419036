"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and merging of sorted runs."""

from collections.abc import Sequence

import numpy as np

from floorstats.llm.arrays import sliding_uint64, sizes_to_offsets, run_starts

# Number of consecutive positions processed by each vectorized lane of Kasai's algorithm.
_LANE = 64


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data`` and its inverse, the rank of each suffix.

    Uses Larsson and Sadakane's prefix doubling ("Faster Suffix Sorting", 2007). Suffixes that share
    their first ``depth`` bytes form a group, ranked by its first index. Each pass sorts only the
    groups with ties, by the rank of the suffix that starts ``depth`` bytes later.
    """
    size = len(data)
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    unsorted = np.arange(size)
    keys = sliding_uint64(data)[:size].byteswap()
    depth = 8
    while len(unsorted):
        key_order = np.argsort(keys)
        suffixes = order[unsorted] = order[unsorted][key_order]
        is_group_start = run_starts(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(unsorted * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unsorted = unsorted[is_tied]
        suffixes = suffixes[is_tied]
        # Suffixes with no bytes beyond this depth sort first, in order of increasing length.
        shifted = suffixes + depth
        subkeys = size + np.where(
            shifted < size, ranks.take(shifted, mode="clip"), -1 - suffixes
        )
        keys = ranks[suffixes] * (2 * size) + subkeys
        depth = 2 * depth
    return order, ranks


def compute_lcp_array(
    data: np.ndarray, order: np.ndarray, ranks: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP of each sorted suffix with its predecessor, capped at ``limit`` bytes.

    Following Kasai et al. (2001), the LCP drops by at most one from one text position to the next,
    so each comparison resumes from there. Blocks of the text advance in lockstep as vector lanes.
    """
    size, words = len(data), sliding_uint64(data)
    predecessors = np.where(ranks > 0, order[ranks - 1], size)
    lcp = np.zeros(size, np.int64)
    lane_lcp = np.zeros(-(-size // _LANE), np.int64)
    for step in range(_LANE):
        current = np.arange(step, size, _LANE)
        previous = predecessors[step::_LANE]
        max_lcp = np.minimum(size - np.maximum(current, previous), limit)
        lane_lcp = np.maximum(lane_lcp[: len(current)] - 1, 0)
        lanes = np.flatnonzero(lane_lcp < max_lcp)
        while len(lanes):
            n_matched = lane_lcp[lanes]
            diff_bits = (
                words[current[lanes] + n_matched] ^ words[previous[lanes] + n_matched]
            )
            n_matched += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            lane_lcp[lanes] = n_matched
            lanes = lanes[(diff_bits == 0) & (n_matched < max_lcp[lanes])]
        lane_lcp = lcp[step::_LANE] = np.minimum(lane_lcp, max_lcp)
    return lcp[order]


def flag_shared_keys(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask over the concatenated runs, flagging keys that also occur in another run.

    Each run must be sorted and free of duplicates. Runs are merged pairwise using binary search.
    """
    offsets = sizes_to_offsets(np.array([len(run) for run in runs]))
    is_shared = np.zeros(offsets[-1], bool)
    queue = [(run, offset + np.arange(len(run))) for run, offset in zip(runs, offsets)]
    while len(queue) > 1:
        merged = []
        for (keys, ids), (new_keys, new_ids) in zip(queue[::2], queue[1::2]):
            pos = np.searchsorted(keys, new_keys)
            is_match = keys.take(pos, mode="clip") == new_keys
            is_shared[ids[pos[is_match]]] = is_shared[new_ids[is_match]] = True
            pos = pos[~is_match]
            new_keys = new_keys[~is_match]
            new_ids = new_ids[~is_match]
            merged.append(
                (np.insert(keys, pos, new_keys), np.insert(ids, pos, new_ids))
            )
        queue = merged + queue[2 * len(merged) :]
    return is_shared
