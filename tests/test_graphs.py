"""Tests comparing the graph algorithms with pure-Python reference implementations."""

import random
from collections import Counter

import pytest

from floorstats.operators import graphs
from floorstats.plans.floor.queries import location_traffic_rank
from tests.support.duck import run_named_statement
from tests.support.tables import make_dataframe, collect_sorted_rows


def test_follow_links_resolves_long_chains_and_detects_cycles(spark):
    chain = {n: n + 1 for n in range(300)}
    cycle = {1_000 + n: 1_000 + (n + 1) % 37 for n in range(37)}
    path_to_cycle = {2_000 + n: 2_001 + n for n in range(70)} | {2_070: 1_000}
    links_df = make_dataframe(
        spark, "node int, target int", (chain | cycle | path_to_cycle).items()
    )
    paths_df = graphs.follow_links(links_df)

    resolved = collect_sorted_rows(paths_df.filter("ended"), "node", "end", "hops")
    assert resolved == [(n, 300, 300 - n) for n in chain]
    assert collect_sorted_rows(paths_df.filter("NOT ended"), "node") == list(
        zip(cycle | path_to_cycle)
    )


def test_connected_components_on_path_star_and_sparse_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(200), 200)
    pairs = [
        *zip(path, path[1:]),
        *((1_999, n) for n in range(1_000, 1_100)),
        *(rng.sample(range(3_000, 3_300), 2) for _ in range(160)),
    ]
    components = {}
    for a, b in pairs:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))

    edges_df = make_dataframe(
        spark, "high int, low int", {(max(pair), min(pair)) for pair in pairs}
    )
    assert collect_sorted_rows(graphs.connected_components(edges_df)) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def reference_page_rank(weights: Counter, iterations: int) -> dict:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contribs = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contribs[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contrib
            for node, contrib in contribs.items()
        }
    return scores


def test_location_rank_matches_reference_page_rank_on_valid_moves(spark, sample_dir):
    moves = run_named_statement(sample_dir, "stored_scans").query("is_valid")
    ranked = location_traffic_rank(spark, sample_dir).collect()

    expected = reference_page_rank(Counter(zip(moves["from_loc"], moves["to_loc"])), 20)
    assert {row.loc: row.score for row in ranked} == pytest.approx(expected, rel=1e-10)
    assert Counter({row.loc: row.moves_in for row in ranked}) == Counter(
        moves["to_loc"]
    )
    assert Counter({row.loc: row.moves_out for row in ranked}) == Counter(
        moves["from_loc"]
    )


def test_page_rank_handles_source_and_dangling_nodes_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "BROADCAST_NODES", 0)
    weights = Counter({("source", "a"): 1, ("a", ""): 5, ("a", "A"): 2, ("A", "a"): 1})
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_dataframe(spark, "source string, target string, weight int", rows)
    ranked_df = graphs.page_rank(edges_df, iterations=3, damping=0.85)
    assert dict(collect_sorted_rows(ranked_df, "node", "score")) == pytest.approx(
        reference_page_rank(weights, 3)
    )


def test_page_rank_counts_all_iterations_against_the_broadcast_limit(
    spark, monkeypatch
):
    plans = []
    original_materialize = graphs.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    monkeypatch.setattr(graphs, "BROADCAST_NODES", 5)
    weights = Counter({("a", "b"): 1, ("b", "c"): 5, ("b", "a"): 2})
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = make_dataframe(spark, "source string, target string, weight int", rows)
    ranked_df = graphs.page_rank(edges_df, iterations=3, damping=0.85)

    assert not any("Broadcast" in plan for plan in plans[-3:])
    assert dict(collect_sorted_rows(ranked_df, "node", "score")) == pytest.approx(
        reference_page_rank(weights, 3)
    )


def test_location_rank_is_empty_for_empty_input(spark, empty_dir):
    assert location_traffic_rank(spark, empty_dir).isEmpty()
