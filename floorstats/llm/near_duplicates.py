"""Near-duplicate document detection using b-bit MinHash and locality-sensitive hashing (LSH).

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Bucket sets by LSH band. Compare each member only with its bucket's pivot (the smallest id),
   which connects a group of any size with a linear number of pairs.
3. If a bucket's other members still span several components, compare them across components so
   that no edge that could change a group is missed. Members of oversized buckets are first
   rebucketed by their rarest shingles, an exact filter that prunes false positives.

Each comparison first estimates the similarity from the packed signatures, then verifies it on the
full shingle sets. Texts are shuffled only for pairs that pass the estimate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorstats.llm.arrays import (
    to_byte_buffer,
    chunk_slices,
    to_list_array,
    text_chunks,
)
from floorstats.llm.corpus import (
    filter_by_keys,
    row_key,
    checkpoint_and_cleanup,
    text_or_empty,
)
from floorstats.llm.minhash import MinHash, shingle_sets
from floorstats.operators.graphs import connected_components
from floorstats.operators.lookups import join_lookup

# Buckets with more members than this are oversized and go through prefix filtering.
CROWD = 8
# Approximate number of bucket members on each side of a comparison tile.
TILE_SIDE = 256

Size = TypeVar("Size", int, np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match settings: texts match if their shingle sets have at least ``percent``% Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80
    minhash: MinHash = MinHash()

    def is_plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        min_estimate = self.minhash.least_estimate(self.percent / 100)
        return self.minhash.similarity(left, right) >= min_estimate

    def is_enough(self, overlap: Size, total_size: Size) -> Size:
        return 100 * overlap >= self.percent * (total_size - overlap)

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and self.is_enough(overlap, len(left) + len(right))


def compute_sketches(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, set ``digest``, ``signature`` and ``buckets``."""
    minhash = likeness.minhash

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_chunks(batch):
                sets = shingle_sets(texts, likeness.shingle_words)
                minima = minhash.minima(sets)
                keys = minhash.band_keys(minima)
                fields = {
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(
                        [
                            xxhash.xxh3_128_digest(shingles.tobytes())
                            for shingles in sets
                        ]
                    ),
                    "signature": pa.array(
                        [packed.tobytes() for packed in minhash.pack(minima)]
                    ),
                    "buckets": to_list_array(
                        keys.ravel(), np.full(len(sets), minhash.bands)
                    ),
                }
                yield pa.StructArray.from_arrays(fields.values(), list(fields))

    schema = "n_shingles bigint, digest binary, signature binary, buckets array<bigint>"
    sketches = docs.select(
        "doc_id", F.arrow_udf(sketch_batches, schema)(text_or_empty()).alias("sketch")
    )
    return sketches.select("doc_id", "sketch.*")


class _TileSide(NamedTuple):
    """The bucket members on one side of a tile, stored as one array per field."""

    doc_id: np.ndarray
    component: np.ndarray
    n_shingles: np.ndarray
    reach: np.ndarray
    signature: np.ndarray


def _unpack_signatures(signatures: pa.Array) -> np.ndarray:
    return to_byte_buffer(signatures)[0].view(np.uint64).reshape(len(signatures), -1)


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join an (id, value) table to both ids of each pair. Pairs with a skewed key can be split."""
    with_high = join_lookup(pairs, values.toDF("high", "of_high"), ["high"], "inner")
    return join_lookup(with_high, values.toDF("low", "of_low"), ["low"], "inner")


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return each multi-member ``bucket``, its smallest id as ``pivot`` and every other ``doc_id``."""
    members = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n")
    )
    with_pivot = join_lookup(
        members, buckets.filter("n > 1").drop("n"), ["bucket"], "inner"
    )
    return checkpoint_and_cleanup(with_pivot.filter("doc_id > pivot"))


def _pivot_pairs(
    members: DataFrame, signatures: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def compare_signatures(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            likeness.is_plausible(_unpack_signatures(left), _unpack_signatures(right))
        )

    pairs = members.select(
        F.col("doc_id").alias("high"), F.col("pivot").alias("low")
    ).distinct()
    is_candidate = F.arrow_udf(compare_signatures, "boolean")("of_high", "of_low")
    return (
        _join_pair_values(pairs, signatures).filter(is_candidate).select("high", "low")
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep multi-component buckets, adding each one's ``total`` size and ``largest`` component."""
    component_sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("total")
    )
    return checkpoint_and_cleanup(
        join_lookup(members, buckets.filter("total > largest.n"), ["bucket"], "inner")
    )


def _bucket_by_rare_shingles(
    docs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Rebucket documents by rare shingles so that every matching pair shares a bucket.

    This is positional prefix filtering (Xiao et al., 2008). The overlap of two sets is bounded by
    the ``reach`` of their rarest shared shingle: the number of shingles in a set that are at least
    as frequent. A set is assigned to a shingle's bucket only if that bound could meet the
    similarity threshold with the smallest set in the bucket.
    """

    def extract_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in text_chunks(batch):
                sets = shingle_sets(chunk, likeness.shingle_words)
                yield to_list_array(
                    np.concatenate(sets).view(np.int64), np.array(list(map(len, sets)))
                )

    with_text = _get_texts_by_id(docs.select("doc_id"), texts).join(docs, "doc_id")
    sets = with_text.withColumn(
        "set", F.arrow_udf(extract_shingles, "array<bigint>")("text")
    )
    metadata_cols = (row_key().alias("row"), "component", F.size("set").alias("size"))
    # With a plain explode, Spark would infer a filter on the set and push it down to all texts.
    shingles = checkpoint_and_cleanup(
        sets.select(*metadata_cols, F.explode_outer("set").alias("bucket"))
    )
    shingle_counts = shingles.groupBy("bucket").count().filter("count > 1")
    with_counts = join_lookup(shingles, shingle_counts, ["bucket"], "inner")

    max_overlap = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("count"), "bucket")
    )
    ranked = with_counts.withColumn("reach", max_overlap.cast("bigint"))
    is_in_prefix = likeness.is_enough(F.col("reach"), F.col("size") + F.col("reach"))
    prefixes = checkpoint_and_cleanup(ranked.filter(is_in_prefix))
    min_sizes = prefixes.groupBy("bucket").agg(
        F.min("size").cast("bigint").alias("smallest")
    )
    can_match = likeness.is_enough(F.col("reach"), F.col("size") + F.col("smallest"))
    members = join_lookup(prefixes, min_sizes, ["bucket"], "inner").filter(can_match)
    return checkpoint_and_cleanup(
        members.select("bucket", "row.doc_id", "component", "reach")
    )


def _get_unresolved_members(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the members that still need comparing with other components in their bucket."""
    mixed = _filter_mixed_buckets(members).withColumn(
        "reach", F.lit(None).cast("bigint")
    )
    oversized = mixed.filter(F.col("total") > CROWD).select("doc_id", "component")
    if oversized.isEmpty():
        return mixed
    rebucketed = _filter_mixed_buckets(
        _bucket_by_rare_shingles(oversized.distinct(), texts, likeness)
    )
    return mixed.filter(F.col("total") <= CROWD).unionByName(rebucketed)


def _build_tiles(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Split multi-component buckets into tiles of bounded ``left`` and ``right`` member lists.

    Members of a bucket's largest component are never paired with each other.
    """
    with_signatures = members.join(
        sketches.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    member = F.struct(*_TileSide._fields).withField(
        "reach", F.coalesce("reach", "n_shingles")
    )

    # Blocks of members outside the largest component are numbered first. Each of them is paired
    # with itself and with every later block.
    n_other_blocks = F.ceil((F.col("total") - F.col("largest.n")) / TILE_SIDE)
    n_largest_blocks = F.ceil(F.col("largest.n") / TILE_SIDE)
    doc_hash = F.xxhash64("doc_id")
    is_other_component = F.col("component") != F.col("largest.component")
    block_id = F.when(is_other_component, F.pmod(doc_hash, n_other_blocks)).otherwise(
        n_other_blocks + F.pmod(doc_hash, n_largest_blocks)
    )
    blocks = with_signatures.groupBy(
        "bucket",
        block_id.alias("side"),
        n_other_blocks.alias("outer"),
        (n_other_blocks + n_largest_blocks).alias("sides"),
    ).agg(F.collect_list(member).alias("members"))

    def explode_range(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(first, last))

    left_blocks = blocks.filter("side < outer").select(
        "bucket", "side", explode_range(F.col("side"), F.col("sides") - 1), "members"
    )
    right_blocks = blocks.select(
        "bucket",
        explode_range(F.lit(0), F.least("side", F.col("outer") - 1)),
        "side",
        "members",
    )
    join_keys = ["bucket", "left_side", "right_side"]
    return (
        left_blocks.toDF(*join_keys, "left")
        .join(right_blocks.toDF(*join_keys, "right"), join_keys)
        .select("left", "right")
    )


def _tile_pairs(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the cross-component pairs in each tile that pass the similarity estimate."""

    def unpack_sides(member_lists: pa.ListArray) -> Iterator[_TileSide]:
        *numeric_fields, signatures = member_lists.flatten().flatten()
        fields = (
            *(field.to_numpy() for field in numeric_fields),
            _unpack_signatures(signatures),
        )
        split_indices = np.cumsum(member_lists.value_lengths().to_numpy())[:-1]
        return map(_TileSide, *(np.split(field, split_indices) for field in fields))

    def compare_sides(left: _TileSide, right: _TileSide) -> np.ndarray:
        max_overlap = np.minimum.outer(left.reach, right.reach)
        can_match = likeness.is_enough(
            max_overlap, left.n_shingles[:, None] + right.n_shingles
        )
        i, j = np.nonzero(
            can_match & np.not_equal.outer(left.component, right.component)
        )
        is_candidate = likeness.is_plausible(left.signature[i], right.signature[j])
        return np.sort(
            [left.doc_id[i[is_candidate]], right.doc_id[j[is_candidate]]], axis=0
        )

    def find_candidate_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_pairs = np.prod(
                [side.value_lengths().to_numpy() for side in batch.columns], axis=0
            )
            for rows in chunk_slices(n_pairs, 1 << 20):
                pairs = map(
                    compare_sides,
                    unpack_sides(batch["left"][rows]),
                    unpack_sides(batch["right"][rows]),
                )
                low, high = np.concatenate(list(pairs), axis=1)
                yield pa.record_batch({"high": high, "low": low})

    return tiles.mapInArrow(find_candidate_pairs, "high bigint, low bigint").distinct()


def _get_texts_by_id(ids: DataFrame, texts: DataFrame) -> DataFrame:
    return filter_by_keys(texts, F.col("doc_id"), ids, "semi").distinct()


def _confirmed(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""

    def compute_shingles(chunk: pa.Array) -> list[np.ndarray]:
        encoded = chunk.dictionary_encode()
        sets = shingle_sets(encoded.dictionary, likeness.shingle_words)
        return [sets[index] for index in encoded.indices.to_numpy()]

    def compare_texts(left: pa.Array, right: pa.Array) -> pa.Array:
        results = []
        for rows in chunk_slices(
            np.diff(to_byte_buffer(left)[1] + to_byte_buffer(right)[1]), 2 << 20
        ):
            results += map(
                likeness.holds,
                compute_shingles(left[rows]),
                compute_shingles(right[rows]),
            )
        return pa.array(results, pa.bool_())

    pairs = checkpoint_and_cleanup(pairs)
    if pairs.isEmpty():
        return pairs
    candidate_ids = pairs.select(F.explode(F.array("high", "low"))).distinct()
    candidate_texts = checkpoint_and_cleanup(_get_texts_by_id(candidate_ids, texts))
    is_match = F.arrow_udf(compare_texts, "boolean")("of_high", "of_low")
    return checkpoint_and_cleanup(
        _join_pair_values(pairs, candidate_texts)
        .filter(is_match)
        .select("high", "low")
        .distinct()
    )


def _with_component(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    labelled = join_lookup(rows, components.toDF(node, "component"), [node])
    return labelled.withColumn("component", F.coalesce("component", node))


def _find_components(
    sketches: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each shingle set connected to one with a smaller id."""
    members = _shared_buckets(sketches)
    signatures = sketches.select("doc_id", "signature")
    pivot_edges = _confirmed(
        _pivot_pairs(members, signatures, likeness), texts, likeness
    )
    components = connected_components(pivot_edges)

    labelled = checkpoint_and_cleanup(
        _with_component(members.drop("pivot"), "doc_id", components)
    )
    tiles = _build_tiles(_get_unresolved_members(labelled, texts, likeness), sketches)
    cross_component_edges = _confirmed(_tile_pairs(tiles, likeness), texts, likeness)
    if cross_component_edges.isEmpty():
        return components
    return connected_components(
        components.toDF("high", "low").unionByName(cross_component_edges)
    )


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each group is a connected component of matching documents. Its smallest id becomes the
    ``component_id`` and is marked as ``kept``. Texts are split on ASCII whitespace, with A-Z
    lowercased, and are never truncated.

    Null or empty texts have no shingles or matches. Rows with a null id have no matches or
    component, and are kept. Rows that share an id, such as duplicate rows, share a component and
    each appear in the output. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sketches = checkpoint_and_cleanup(compute_sketches(texts, likeness))
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    eligible = sketches.filter(is_eligible)
    agg_exprs = (
        F.first(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    )
    unique_sketches = checkpoint_and_cleanup(
        eligible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *agg_exprs)
    )
    components = _find_components(unique_sketches, texts, likeness)
    components_by_digest = _with_component(
        unique_sketches.select("digest", "doc_id"), "doc_id", components
    )
    grouped = join_lookup(eligible, components_by_digest.drop("doc_id"), ["digest"])
    ineligible = sketches.filter(~is_eligible).withColumn("component", F.col("doc_id"))
    return grouped.unionByName(ineligible).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving the input columns.

    If several rows share the kept id, one whose text sorts first is retained. All rows with a null
    id are retained.
    """
    groups = near_duplicate_groups(docs, likeness).filter("doc_id IS NOT NULL")
    duplicates = checkpoint_and_cleanup(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = filter_by_keys(
        docs, F.col("doc_id"), duplicates.select("doc_id"), "anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_keys(docs, F.col("doc_id"), repeated_ids, "semi")
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), text_or_empty()).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
