"""Exact substring deduplication: remove long repeated substrings using suffix arrays.

Comparing all pairs of shards would be quadratic in the corpus size, so the corpus is partitioned
by content instead:

1. Split texts into overlapping segments (``pieces``) so that equal substrings fall in segments with
   the same anchor (see ``anchors``). Segments with a unique anchor have no repeats and are pruned.
2. Partition the remaining segments into small shards by anchor. Each shard builds a suffix array
   and finds repeated substrings from its longest common prefix (LCP) array.
3. Salt skewed anchors across several shards. These shards emit their distinct substrings as sorted
   runs, which are merged by binary search in the same number of independent partitions.

Hashes are used only for partitioning. Substring equality is always checked byte for byte.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floorstats.llm.anchors import MIN_WINDOW_LENGTH, split_segments
from floorstats.llm.arrays import (
    to_byte_buffer,
    chunk_slices,
    sliding_uint64,
    to_list_array,
    mix64,
    concat_ranges,
    run_starts,
)
from floorstats.llm.corpus import (
    row_key,
    checkpoint_and_cleanup,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from floorstats.llm.suffix_array import (
    compute_lcp_array,
    flag_shared_keys,
    suffix_array,
)
from floorstats.operators.lookups import join_lookup


@dataclass(frozen=True)
class ShardingConfig:
    """Target segment counts per shard, in total and per anchor. Does not affect results."""

    pieces: int = 2048
    pieces_of_anchor: int = 1024


class Shard:
    """A suffix array over a batch of segments. Duplicate segments are indexed once and counted."""

    def __init__(self, pieces: pa.RecordBatch, length: int):
        self._pieces, self._length = pieces, length
        encoded = pieces["bytes"].dictionary_encode()
        self._variants = encoded.indices.to_numpy()
        self._data, self._offsets = to_byte_buffer(encoded.dictionary)
        self._variant_at = np.repeat(
            np.arange(len(encoded.dictionary)), np.diff(self._offsets)
        )

        order, ranks = suffix_array(self._data)
        substring_ids = np.cumsum(
            compute_lcp_array(self._data, order, ranks, length) < length
        )
        is_window = order + length <= self._offsets[1:][self._variant_at[order]]
        # Window positions in suffix order, each with an ID shared only by identical windows.
        self._windows = order[is_window]
        self._strings = substring_ids[is_window]
        counts = np.bincount(self._variants)[self._variant_at[self._windows]]
        self._is_repeated = np.zeros(len(self._data), bool)
        self._is_repeated[self._windows] = (
            np.bincount(self._strings, counts)[self._strings] > 1
        )

    def repeated_spans(self) -> pa.StructArray:
        """Return the spans of each segment covered by substrings repeated within this shard."""
        starts, stops = (
            np.flatnonzero(np.diff(self._is_repeated, prepend=False)).reshape(-1, 2).T
        )
        first_run = np.searchsorted(starts, self._offsets)
        n_runs = np.diff(first_run)[self._variants]
        runs = concat_ranges(first_run[self._variants], n_runs)
        segments = np.repeat(np.arange(len(n_runs)), n_runs)
        return self._spans(segments, starts[runs], (stops - starts)[runs])

    def sorted_runs(self) -> Iterator[tuple[int, bytes, pa.StructArray]]:
        """Yield the distinct substrings of salted anchors as one sorted run per merge key.

        Each substring has a span, which is null if this shard already flagged it as repeated.
        """
        segment_by_variant = np.unique(self._variants, return_index=True)[1]
        windows = self._windows[run_starts(self._strings)]
        segments = segment_by_variant[self._variant_at[windows]]
        parts = self._pieces["parts"].to_numpy()[segments].astype(np.uint64)
        windows = windows[parts > 1]
        segments = segments[parts > 1]
        parts = parts[parts > 1]
        if not len(windows):
            return

        words = sliding_uint64(self._data)
        content_hashes = np.zeros(len(windows), np.uint64)
        for offset in range(0, self._length - 7, 8):
            content_hashes = mix64(content_hashes + words[windows + offset])
        anchors = self._pieces["anchor"].to_numpy()[segments].view(np.uint64)
        merge_keys = (anchors + (content_hashes >> np.uint64(32)) % parts).view(
            np.int64
        )
        order = np.argsort(merge_keys, kind="stable")
        substrings = sliding_window_view(self._data, self._length)
        for run in np.split(order, np.flatnonzero(run_starts(merge_keys[order]))[1:]):
            compressed = zstandard.compress(substrings[windows[run]].tobytes())
            unflagged_indices = pa.array(
                np.arange(len(run)), mask=self._is_repeated[windows[run]]
            )
            spans = self._spans(segments[run], windows[run], 1).take(unflagged_indices)
            yield int(merge_keys[run[0]]), compressed, spans

    def _spans(
        self, pieces: np.ndarray, pos: np.ndarray, n_windows: np.ndarray
    ) -> pa.StructArray:
        """Convert runs of windows at shard positions to spans in the source documents."""
        offset_in_segment = pos - self._offsets[self._variants[pieces]]
        starts = self._pieces["start"].to_numpy()[pieces] + offset_in_segment
        fields = [
            self._pieces["row"].take(pieces),
            starts,
            starts + n_windows + self._length - 1,
        ]
        return pa.StructArray.from_arrays(fields, ["row", "start", "end"])


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """Split each text into segments and return their positions and anchors."""

    def segment_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in chunk_slices(np.diff(to_byte_buffer(batch)[1]), 4 << 20):
                segments = split_segments(*to_byte_buffer(batch[rows]), length)
                fields = pa.StructArray.from_arrays(segments[1:], segments._fields[1:])
                yield to_list_array(
                    fields, np.bincount(segments.text, minlength=len(batch[rows]))
                )

    schema = "array<struct<start: bigint, windows: bigint, anchor: bigint>>"
    segmented = checkpoint_and_cleanup(
        texts.select("row", F.arrow_udf(segment_texts, schema)("bytes").alias("pieces"))
    )
    return segmented.select("row", F.inline("pieces"))


def _find_candidate_segments(pieces: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Collect each text's segments with a non-unique anchor, plus that anchor's shard count."""
    anchors = pieces.groupBy("anchor").count().where("count > 1")
    parts = F.ceil(F.col("count") / sharding.pieces_of_anchor).alias("parts")
    candidates = join_lookup(
        pieces, anchors.select("anchor", parts), ["anchor"], "inner"
    )
    segment_set = F.collect_set(F.struct("start", "windows", "anchor", "parts"))
    return checkpoint_and_cleanup(
        candidates.groupBy("row").agg(segment_set.alias("pieces"))
    )


def _search_shards(
    texts: DataFrame, candidates: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return one row of repeated ``spans`` per shard and one ``merge``-keyed row per sorted run."""
    span_type = f"struct<row: {dict(texts.dtypes)['row']}, start: bigint, end: bigint>"
    schema = StructType.fromDDL(
        f"merge bigint, strings binary, spans array<{span_type}>"
    )

    def search_shard(pieces: pa.Table) -> pa.Table:
        shard = Shard(pieces.combine_chunks().to_batches()[0], length)
        merge_keys, strings, spans = zip(
            (None, None, shard.repeated_spans()), *shard.sorted_runs()
        )
        span_lists = to_list_array(
            pa.concat_arrays(spans), np.array([len(arr) for arr in spans])
        )
        return pa.table(
            [merge_keys, strings, span_lists], schema=to_arrow_schema(schema)
        )

    total = candidates.agg(F.sum(F.size("pieces"))).first()[0] or 1
    salt = F.pmod(F.xxhash64("row", "start"), F.col("parts"))
    segment_bytes = F.substring(
        "bytes", F.col("start") + 1, F.col("windows") + length - 1
    )
    sharded = (
        texts.join(candidates, "row")
        .select("row", "bytes", F.inline("pieces"))
        .withColumn("bytes", segment_bytes)
        .withColumn(
            "shard",
            F.pmod(F.xxhash64("anchor", salt), math.ceil(total / sharding.pieces)),
        )
    )
    return checkpoint_and_cleanup(
        sharded.drop("windows").groupBy("shard").applyInArrow(search_shard, schema)
    )


def _merge_shards(runs: DataFrame, length: int) -> DataFrame:
    """Return the spans of substrings that appear in the runs of more than one shard.

    Identical runs are deduplicated first, so a substring common to all shards does not skew a task.
    """

    def merge_runs(group: pa.Table) -> pa.Table:
        decompressed = (
            zstandard.decompress(blob) for blob in group["strings"].to_pylist()
        )
        keys = [np.frombuffer(buffer, f"S{length}") for buffer in decompressed]
        sizes = np.array([len(run) for run in keys])
        is_shared = flag_shared_keys(keys) | np.repeat(
            group["count"].to_numpy() > 1, sizes
        )
        return group.drop_columns("count").append_column(
            "found", to_list_array(is_shared, sizes)
        )

    distinct_runs = runs.groupBy("merge", "strings").count()
    schema = "merge bigint, strings binary, found array<boolean>"
    merged = distinct_runs.groupBy("merge").applyInArrow(merge_runs, schema)
    shared_spans = F.filter(
        "spans", lambda span, index: span.isNotNull() & F.col("found")[index]
    )
    return join_lookup(runs, merged, ["merge", "strings"], "inner").select(
        F.inline(shared_spans)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted spans where they overlap or touch, and keep the remaining bytes."""
    removed_spans, kept_bytes = [], []
    for text, text_spans in zip(texts, spans):
        bounds = [0]
        for start, end in zip(
            *(field.to_pylist() for field in text_spans.values.flatten())
        ):
            if len(bounds) > 1 and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        data = text.as_py()
        removed_spans.append(list(zip(bounds[1::2], bounds[2::2])))
        kept_bytes.append(
            b"".join(data[a:b] for a, b in zip(bounds[::2], [*bounds[1::2], None]))
        )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    fields = [pa.array(removed_spans, spans_type), pa.array(kept_bytes, pa.binary())]
    return pa.StructArray.from_arrays(fields, ["removed", "kept_bytes"])


def remove_repeats(
    docs: DataFrame, length: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add the ``removed`` byte ranges and remaining ``kept_bytes`` of each row's UTF-8 text.

    A byte is removed if it lies in a ``length``-byte substring that also occurs at another position
    in the same or another text. All occurrences are removed, so no tie-break is needed and
    duplicate rows count as repeats of each other. A range may split a multi-byte character. Null
    text is treated as empty, texts are never truncated, and IDs may be null. Other columns pass
    through unless their names collide with an output column. Empty input returns an empty result.
    """
    if length < MIN_WINDOW_LENGTH:
        raise ValueError(f"length must be at least {MIN_WINDOW_LENGTH}")
    text_bytes = text_or_empty().cast("binary")
    texts = docs.select(row_key().alias("row"), text_bytes.alias("bytes"))
    candidates = _find_candidate_segments(_pieces(texts, length), sharding)
    shard_results = _search_shards(texts, candidates, length, sharding)
    intra_shard = shard_results.where("merge IS NULL").select(F.inline("spans"))
    cross_shard = _merge_shards(shard_results.where("merge IS NOT NULL"), length)

    key = unique_column_name(docs, "row")
    spans = unique_column_name(docs, "spans")
    ordered = F.sort_array(F.collect_set(F.struct("start", "end")))
    doc_spans = (
        intra_shard.unionByName(cross_shard)
        .groupBy("row")
        .agg(ordered)
        .toDF(key, spans)
    )
    schema = "removed array<struct<start: bigint, end: bigint>>, kept_bytes binary"
    result = F.arrow_udf(_remove_spans, schema)(
        text_bytes, F.coalesce(spans, F.array())
    )
    joined = docs.join(doc_spans.hint("rebalance"), row_key() == F.col(key), "left")
    return with_struct_fields(joined, result).drop(key, spans)
