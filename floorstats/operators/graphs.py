"""Iterative graph algorithms on edge lists.

Every iteration ends in a reliable checkpoint, which truncates the lineage and limits recomputation
after an executor failure to one step. Adjacency lists are never collected: neighbours are
aggregated or joined, and adaptive query execution splits a high-degree node's edges across tasks.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.functions.columns import coalesce_zero
from floorstats.operators.hot_keys import estimate_num_partitions
from floorstats.operators.lookups import join_lookup
from floorstats.sources.scratch import materialize, spool

# Maximum number of node scores that PageRank broadcasts across all iterations, since every
# broadcast is first collected on the driver. Larger graphs use a shuffle join instead.
BROADCAST_NODES = 1_000_000


def follow_links(edges: DataFrame) -> DataFrame:
    """Traverse from every ``node`` along each node's single ``target`` to a terminal node.

    Returns ``node``, ``end``, ``hops`` and ``ended``; ``end`` and ``hops`` are not meaningful for
    paths that enter a cycle. Pointer jumping doubles the distance covered in each iteration, so a
    chain of a million edges takes about twenty iterations.
    """
    paths = materialize(
        edges.select(
            "node",
            F.col("target").alias("end"),
            F.lit(1).cast("bigint").alias("hops"),
            F.lit(False).alias("ended"),
        )
    )
    unresolved_count = paths.count()
    while unresolved_count:
        next_segments = paths.select("node", F.struct("end", "hops", "ended")).toDF(
            "end", "on"
        )
        extended_paths = (
            paths.filter(~F.col("ended"))
            .join(next_segments, "end", "left")
            .select(
                "node",
                F.coalesce("on.end", "end").alias("end"),
                (F.col("hops") + coalesce_zero("on.hops")).alias("hops"),
                F.coalesce("on.ended", F.lit(True)).alias("ended"),
            )
        )
        paths = materialize(paths.filter("ended").unionByName(extended_paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter(~F.col("ended")).count()
        # The unresolved path closest to a terminal node always reaches it, so no progress means
        # that all remaining paths lead into cycles.
        if unresolved_count == previous_count:
            break
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node of its ``component``; that node itself has no row.

    ``edges`` has distinct pairs with ``high`` greater than ``low``. This is the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): the edge count never grows, and long paths shrink geometrically.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, ["low"])
    return materialize(joined.select("high", F.coalesce("lowest", "low").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of them."""
    joined = join_lookup(edges, _get_min_neighbours(edges), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return materialize(
        joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).count() == 0


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run weighted PageRank over distinct ``source``, ``target`` pairs with a positive ``weight``.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. Scores sum to 1: any score not
    propagated along an edge, including that of dangling nodes, is redistributed uniformly.
    """
    edges = materialize(edges)
    nodes = _index_nodes(edges)
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.withColumn("score", F.lit(0.0)).drop("id")

    sources = nodes.select(F.col("node").alias("source"), "id", "weight_out")
    targets = nodes.select(
        F.col("node").alias("target"), F.col("id").alias("target_id")
    )
    transition_weight = (damping * F.col("weight") / F.col("weight_out")).alias("share")
    indexed_edges = edges.join(sources, "source").join(targets, "target")
    use_broadcast = num_nodes * iterations <= BROADCAST_NODES

    incoming_scores = nodes.select("id", F.lit(0.0).alias("received")).limit(0)
    base_score = 1 / num_nodes
    with _partitioned_edges(
        indexed_edges.select("id", "target_id", transition_weight), use_broadcast
    ) as transitions:
        for _ in range(iterations):
            # Keep the changing base_score literal outside the sums, so that the generated code for
            # the pass over the edges is compiled only once.
            contribution_sum = F.sum(
                F.col("share") * coalesce_zero("received")
            ) + base_score * F.sum("share")
            hinted_scores = incoming_scores.hint(
                "broadcast" if use_broadcast else "shuffle_hash"
            )
            by_target = transitions.join(hinted_scores, "id", "left").groupBy(
                F.col("target_id").alias("id")
            )
            incoming_scores = materialize(
                by_target.agg(contribution_sum.alias("received"))
            )
            base_score = (
                1 - incoming_scores.agg(F.sum("received")).first()[0]
            ) / num_nodes
    score = (coalesce_zero("received") + base_score).alias("score")
    return nodes.join(incoming_scores, "id", "left").select(
        "node", "weight_in", "weight_out", score
    )


@contextmanager
def _partitioned_edges(shares: DataFrame, for_broadcast: bool) -> Iterator[DataFrame]:
    """Yield the edges, partitioned so that no iteration within the block has to shuffle them."""
    if for_broadcast:
        # Co-locating a node's incoming edges in one file lets iterations sum before the shuffle.
        yield spool(shares.hint("rebalance", "target_id"))
        return
    # A cached DataFrame keeps its partitioning, so only the scores are shuffled for the join.
    spooled = spool(shares)
    by_source = spooled.repartition(
        estimate_num_partitions(spooled.sparkSession, spooled.count()), "id"
    ).persist()
    try:
        by_source.count()
        yield by_source
    finally:
        by_source.unpersist()


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's total weights and an integer ``id``, a cheaper join key than its name."""
    endpoints = edges.select(
        "weight", F.posexplode(F.array("source", "target")).alias("inward", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum(F.col("weight") * F.col("inward")).alias("weight_in"),
        F.sum(F.col("weight") * (1 - F.col("inward"))).alias("weight_out"),
    )
    return materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
