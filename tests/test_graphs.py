"""Tests for graph algorithms, using low per-task edge limits to force the distributed passes."""

import random

import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, to_sorted_rows
from twinprint.operators import graphs
from twinprint.plans import clusters
from twinprint.sources.tables import create_report_df


def random_graph(seed: int, nodes: range, num_edges: int) -> brute_force.Pairs:
    rng = random.Random(seed)
    return {tuple(sorted(rng.sample(nodes, 2))): 1.0 for _ in range(num_edges)}


DENSE_AND_SPARSE = random_graph(1, range(-30, 30), 150) | random_graph(
    2, range(100, 160), 20
)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    chain_nodes = random.Random(3).sample(range(1000, 3000), 2000)
    chain = dict.fromkeys(zip(chain_nodes, chain_nodes[1:], strict=False), 1.0)
    pairs = chain | {(9999, leaf): 1.0 for leaf in range(5000, 6000)} | DENSE_AND_SPARSE
    edges_df = create_report_df(spark, pairs, "src long, dst long")
    labels = dict(to_sorted_rows(graphs.connected_components(edges_df, task_edges=100)))
    expected = brute_force.find_components_and_hops(
        pairs, brute_force.build_adjacency(pairs)
    )
    assert labels.keys() == expected.keys()
    assert all(labels[node] == labels[root] for node, (root, _) in expected.items())
    assert len(set(labels.values())) == len({root for root, _ in expected.values()})


@pytest.mark.parametrize("task_edges", [60, 10_000])
def test_hops_from_root_match_brute_force(spark, task_edges):
    pairs = DENSE_AND_SPARSE | {(node, node + 1): 1.0 for node in range(200, 235)}
    components = brute_force.find_components_and_hops(
        pairs, brute_force.build_adjacency(pairs)
    )
    rows = [(components[src][0], src, dst) for src, dst in pairs]
    edges_df = create_report_df(spark, rows, "component long, src long, dst long")
    expected = [(node, hops) for node, (_, hops) in components.items() if hops]
    assert_same_rows(graphs.hops_from_root(edges_df, task_edges), expected)


@pytest.mark.parametrize("task_edges", [20, 10_000])
def test_followers_match_sequential_leader_assignment(spark, task_edges):
    adjacency = brute_force.build_adjacency(DENSE_AND_SPARSE)
    components = brute_force.find_components_and_hops(DENSE_AND_SPARSE, adjacency)
    directed = (
        sorted(pair, key=lambda n: (-len(adjacency[n]), n)) for pair in DENSE_AND_SPARSE
    )
    rows = [
        (components[src][0], src, dst, len(adjacency[src])) for src, dst in directed
    ]
    edges_df = create_report_df(
        spark, rows, "component long, src long, dst long, src_priority long"
    )
    assignments = brute_force.assign_leaders(DENSE_AND_SPARSE, adjacency)
    expected = [(node,) for node, (leader, _) in assignments.items() if leader != node]
    assert_same_rows(graphs.find_followers(edges_df, task_edges), expected)


def test_leader_selection(spark, data_dir, library):
    assignments = brute_force.assign_leaders(library.pairs(0.8), library.sets)
    expected = [(mol_id, *assignment) for mol_id, assignment in assignments.items()]
    assert_same_rows(clusters.leader_selection(spark, data_dir), expected)
