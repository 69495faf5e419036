"""Text segmentation that places identical windows in segments with the same anchor.

A window's anchor is its minimum n-gram hash (winnowing: Schleimer et al., 2003), so it depends
only on the window's bytes. Adjacent windows usually share an anchor, and a segment is a run of
such windows. A window can only be a duplicate if its anchor has at least two segments.
"""

from typing import NamedTuple

import numpy as np

from floorstats.llm.arrays import sliding_uint64, mix64, run_starts

MIN_WINDOW_LENGTH = 8

_NGRAM_SIZE = 32
_WINDOW_BATCH_SIZE = 1 << 15
_PERIODIC_SEGMENT_SIZE = 128


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, byte offset, window count and anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window_length: int
) -> Segments:
    """Split the texts at ``offsets`` into segments covering every ``window_length``-byte window."""
    batch_results = [np.zeros((2, 0), np.int64)]
    for batch_start in range(0, len(data) - window_length + 1, _WINDOW_BATCH_SIZE):
        batch = data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_length - 1]
        boundaries, anchors = _find_segment_boundaries(
            batch, offsets - batch_start, window_length
        )
        batch_results.append(
            np.stack([batch_start + boundaries, anchors.view(np.int64)])
        )
    starts, anchors = np.hstack(batch_results)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(data))[1:], offsets[text_indices + 1] - window_length + 1
    )
    columns = (text_indices, starts - offsets[text_indices], ends - starts, anchors)
    return Segments(*(column[ends > starts] for column in columns))


def _find_segment_boundaries(
    data: np.ndarray, text_starts: np.ndarray, window_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting window index and the anchor of each segment."""
    hashes = mix64(sliding_uint64(data)[:-8])
    ngram_size = 8
    while 2 * ngram_size <= min(_NGRAM_SIZE, window_length // 2):
        hashes = mix64(hashes[:-ngram_size] + (hashes[ngram_size:] >> np.uint64(1)))
        ngram_size = 2 * ngram_size

    ngrams_per_window = window_length - ngram_size + 1
    anchors, span = hashes, 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        span = span + step

    # A window can only repeat within a run where the anchor hash re-enters the window. Splitting
    # there gives the anchor a second segment and keeps segments of periodic text short.
    is_start = run_starts(anchors)
    is_start[text_starts[(text_starts >= 0) & (text_starts < len(anchors))]] = True
    starts = np.flatnonzero(is_start)
    repeats = np.flatnonzero((hashes[ngrams_per_window - 1 :] == anchors) & ~is_start)
    offsets_in_run = repeats - starts[np.searchsorted(starts, repeats) - 1]
    boundaries = np.sort(
        np.append(
            starts,
            repeats[run_starts(repeats - offsets_in_run % _PERIODIC_SEGMENT_SIZE)],
        )
    )
    return boundaries, anchors[boundaries]
