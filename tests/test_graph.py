"""Tests for connected components, PageRank and community detection against Python references."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tagtide import scratch
from tagtide.graph.communities import detect_communities
from tagtide.graph.components import connected_components
from tagtide.graph.pagerank import pagerank
from tagtide.plans import networks
from tests.building import make_df
from tests.comparing import assert_rows, query_duckdb

EDGE_SCHEMA = "source string, target string, weight long"


def make_chain_edges(prefix, num_nodes):
    nodes = [f"{prefix}{i:04}" for i in range(num_nodes)]
    return [(a, b, 3) for a, b in pairwise(nodes)]


def make_star_edges(hub, num_leaves):
    return [(hub, f"{hub}-leaf{i}", 3 + i) for i in range(num_leaves)]


def make_clique_edges(prefix, size):
    return [
        (f"{prefix}{a}", f"{prefix}{b}", 10) for a, b in combinations(range(size), 2)
    ]


def load_hashtag_edges(data_dir):
    return [row[:3] for row in query_duckdb(networks.HASHTAG_PAIRS_SQL, data_dir)]


def build_adjacency(edges):
    neighbours = defaultdict(dict)
    for a, b, weight in edges:
        neighbours[a][b] = neighbours[b][a] = weight
    return neighbours


def compute_exact_components(edges):
    neighbours = build_adjacency(edges)
    component_by_node = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = root
                stack.extend(neighbours[node])
    return component_by_node


def assert_pagerank(rows, edges):
    neighbours = build_adjacency(edges)
    node_index = {node: i for i, node in enumerate(neighbours)}
    coefficients = np.eye(len(node_index))
    for source, targets in neighbours.items():
        strength = sum(targets.values())
        for target, weight in targets.items():
            coefficients[node_index[target], node_index[source]] -= (
                0.85 * weight / strength
            )
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(node_index), 0.15)
    ) / len(node_index)
    assert sorted(row[0] for row in rows) == sorted(node_index)
    for node, degree, score in rows:
        assert degree == len(neighbours[node])
        assert score == pytest.approx(expected_scores[node_index[node]], rel=1e-3)


def compute_modularity(community_by_node, edges):
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = sum(
        weight for a, b, weight in edges if community_by_node[a] == community_by_node[b]
    )
    strengths = Counter()
    for node, targets in build_adjacency(edges).items():
        strengths[community_by_node[node]] += sum(targets.values())
    return internal_weight / total_weight - sum(
        (strength / (2 * total_weight)) ** 2 for strength in strengths.values()
    )


def test_connected_components_of_chain_star_and_random_graph(spark, any_plan):
    rng = Random(2)
    random_edges = [
        (f"r{rng.randrange(400)}", f"r{rng.randrange(400)}", 3) for _ in range(220)
    ]
    edges = make_chain_edges("c", 1500) + make_star_edges("hub", 300) + random_edges
    edges += [("", "c0700", 3), ("\0a", "\0b", 3)]
    component_by_node = compute_exact_components(edges)
    sizes = Counter(component_by_node.values())
    expected = [(node, root, sizes[root]) for node, root in component_by_node.items()]
    assert_rows(connected_components(make_df(spark, edges, EDGE_SCHEMA)), expected)


def test_pagerank_converges_on_periodic_and_slow_mixing_graphs(spark, any_plan):
    bridges = [("hub", "c0000", 3), ("c0059", "k0", 10**9)]
    edges = (
        make_star_edges("hub", 400)
        + make_chain_edges("c", 60)
        + make_clique_edges("k", 5)
        + bridges
        + [("x", "y", 3)]
    )
    assert_pagerank(pagerank(make_df(spark, edges, EDGE_SCHEMA)).collect(), edges)


def test_pagerank_does_not_broadcast_scores_or_edges(spark, monkeypatch, capsys):
    original_write_and_read = scratch.write_and_read

    def explain_and_materialize(df, path):
        df.explain()
        return original_write_and_read(df, path)

    monkeypatch.setattr(scratch, "write_and_read", explain_and_materialize)
    edges = make_star_edges("hub", 5) + make_clique_edges("k", 3)
    ranks_df = pagerank(make_df(spark, edges, EDGE_SCHEMA))
    assert_pagerank(ranks_df.collect(), edges)
    ranks_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_hashtag_network_pagerank(spark, any_data):
    assert_pagerank(
        networks.hashtag_pagerank(spark, any_data).collect(),
        load_hashtag_edges(any_data),
    )


def test_detects_one_community_per_clique_in_ring_of_cliques(spark, any_plan):
    ring_edges = [(f"{a}1", f"{b}2", 3) for a, b in pairwise("abcdefa")]
    edges = (
        ring_edges
        + [edge for prefix in "abcdef" for edge in make_clique_edges(prefix, 6)]
        + [("x0", "x1", 3)]
    )
    result_df = detect_communities(make_df(spark, edges, EDGE_SCHEMA))
    expected = [(node, f"{node[0]}0") for node in build_adjacency(edges)]
    assert_rows(result_df.select("node", "group"), expected)


def test_hashtag_network_communities(spark, any_data, sample_data):
    edges = load_hashtag_edges(any_data)
    rows = networks.hashtag_communities(spark, any_data).collect()
    neighbours = build_adjacency(edges)
    component_by_node = compute_exact_components(edges)
    members = defaultdict(list)
    for row in rows:
        members[row.community].append(row.hashtag)
    assert sorted(row.hashtag for row in rows) == sorted(neighbours)
    for hashtag, strength, community, size in rows:
        assert strength == sum(neighbours[hashtag].values())
        assert (community, size) == (min(members[community]), len(members[community]))
        assert component_by_node[hashtag] == component_by_node[community]
    community = {row.hashtag: row.community for row in rows}
    strengths, pair_weights = Counter(), Counter()
    for row in rows:
        strengths[row.community] += row.strength
    for a, b, weight in edges:
        pair_weights[frozenset((community[a], community[b]))] += weight
    for (a, b), weight in (
        (pair, weight) for pair, weight in pair_weights.items() if len(pair) == 2
    ):
        assert (
            weight * strengths.total() <= strengths[a] * strengths[b]
        ), "merging would gain"
    if any_data == sample_data:
        assert (
            compute_modularity({row.hashtag: row.community for row in rows}, edges)
            > 0.75
        )
