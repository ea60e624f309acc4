"""Tests that similarity search matches brute force on every size-dependent execution path."""

import logging
from collections import Counter

import pytest

from tests import brute_force
from tests.brute_force import flat
from tests.helpers import (
    make_analogue_families,
    assert_same_rows,
    make_collection,
    to_sorted_rows,
    get_file_mtimes,
)
from twinprint.errors import InputError
from twinprint.operators import minhash, neighbors
from twinprint.operators.covering import CoveringScheme
from twinprint.operators.minhash import Banding, MinHashModel
from twinprint.operators.pairs import cross_pairs, molecule_pairs, top_pairs
from twinprint.operators.search import (
    closest_links,
    link_sets,
    match_sets,
    spanning_edges,
)
from twinprint.plans import lookups, replicas


@pytest.mark.parametrize(("tau", "depth"), [(0.5, 1), (0.8, 3), (0.87, 2), (1.0, 1)])
def test_exact_search_at_any_threshold_and_depth(spark, library, tau, depth):
    collection = make_collection(spark, library.sets)
    links_df = link_sets(
        collection, tau, CoveringScheme(collection.profile, tau, depth=depth)
    )
    assert_same_rows(
        molecule_pairs(links_df, collection.members), flat(library.pairs(tau))
    )


@pytest.mark.parametrize(
    ("tau", "edits"), [(0.8, 7), (0.97, 14)], ids=["crowds", "tiles"]
)
def test_oversized_buckets_return_each_pair_exactly_once(
    spark, small_blocks, tau, edits
):
    molecules = make_analogue_families(seed=1, families=3, size=150, edits=edits)
    collection = make_collection(spark, molecules.sets)
    pairs_df = molecule_pairs(
        link_sets(collection, tau, with_bits=True), collection.members
    )
    assert_same_rows(pairs_df, flat(molecules.pairs(tau)))


def test_spanning_edges_preserve_dense_components_with_few_edges(spark, small_blocks):
    molecules = make_analogue_families(seed=2, families=1, size=400, edits=4)
    collection = make_collection(spark, molecules.sets)
    set_ids = {set_id for (set_id,) in to_sorted_rows(collection.sets.select("set_id"))}
    edges = to_sorted_rows(spanning_edges(collection, [0.8, 0.95]))
    for tau in (0.8, 0.95):
        edge_pairs = {
            (src, dst): 1.0 for threshold, src, dst in edges if threshold == tau
        }
        true_pairs = molecules.where(set_ids.__contains__).pairs(tau)
        actual, expected = (
            brute_force.find_components_and_hops(pairs, set_ids)
            for pairs in (edge_pairs, true_pairs)
        )
        assert all(actual[node][0] == expected[node][0] for node in set_ids)
    assert sum(threshold == 0.8 for threshold, _, _ in edges) < 2 * len(set_ids)


@pytest.mark.parametrize(
    ("bucket_budget", "keys"), [(10**9, "banding"), (0, "covering")]
)
def test_banded_search_returns_same_pairs_with_banding_or_covering_keys(
    spark, small_blocks, monkeypatch, caplog, bucket_budget, keys
):
    monkeypatch.setattr(minhash, "BUCKET_BUDGET", bucket_budget)
    molecules = make_analogue_families(seed=7, families=2, size=150, edits=7)
    molecules.sets |= {9001: tuple(range(500, 540)), 9002: tuple(range(501, 540))}
    collection = make_collection(spark, molecules.sets)
    # The single hash selects the lowest set bit. Most of a family shares it; 9001 and 9002 differ.
    banding = Banding.consecutive(MinHashModel.from_flat([1, 0]), 1)
    with caplog.at_level(logging.INFO, "twinprint"):
        pairs_df = molecule_pairs(
            link_sets(collection, 0.8, banding), collection.members
        )
    min_bit = {mol_id: bits[0] for mol_id, bits in molecules.sets.items()}
    assert_same_rows(
        pairs_df,
        [p for p in flat(molecules.pairs(0.8)) if min_bit[p[0]] == min_bit[p[1]]],
    )
    assert f"on {keys} keys" in caplog.text


def test_tiled_join_of_two_large_collections_matches_brute_force(spark, small_blocks):
    left = make_analogue_families(seed=3, families=2, size=90, edits=9)
    right = make_analogue_families(seed=4, families=3, size=90, edits=9)
    queries = make_collection(spark, left.sets)
    targets = make_collection(spark, right.sets)
    pairs_df = cross_pairs(
        match_sets(queries, targets, 0.8), queries.members, targets.members
    )
    assert_same_rows(
        pairs_df["id_a", "id_b", "similarity"], flat(left.matches(right, 0.8))
    )


def test_tiled_top_k_search_matches_brute_force(spark, library, monkeypatch):
    monkeypatch.setattr(neighbors, "QUERIES_PER_BLOCK", 2)
    monkeypatch.setattr(neighbors, "MOLECULES_PER_BLOCK", 400)
    query_mols = make_analogue_families(seed=5, families=4, size=5, edits=30)
    queries = make_collection(spark, query_mols.sets)
    targets = make_collection(spark, library.sets)
    top_k_df = neighbors.closest_molecules(queries, targets.molecules, 3)
    assert_same_rows(
        top_k_df["id_a", "id_b"],
        brute_force.top_k_matches(query_mols.matches(library, 1e-9), 3),
    )


def test_top_pairs_use_highest_threshold_with_enough_results(spark):
    molecules = make_analogue_families(seed=6, families=2, size=25, edits=8)
    collection = make_collection(spark, molecules.sets)
    count = len(molecules.pairs(0.95)) + 5
    links_df = closest_links(collection, count, [0.8, 0.9, 0.95])
    assert links_df.where("similarity < 0.9").isEmpty()
    ranked = sorted(flat(molecules.pairs(0.8)), key=lambda pair: (-pair[2], pair))
    expected = [(*pair, rank) for rank, pair in enumerate(ranked[:count], start=1)]
    assert_same_rows(top_pairs(links_df, collection, count), expected)


@pytest.mark.parametrize("tau", [0, 1.01])
def test_rejects_out_of_range_threshold(spark, tau):
    with pytest.raises(InputError, match="threshold"):
        link_sets(make_collection(spark, {1: [1]}), tau)


def test_cross_library_search_matches_brute_force(spark, data_dir, incoming, library):
    expected = flat(incoming.matches(library, 0.8))
    assert_same_rows(lookups.cross_library_matches(spark, data_dir), expected)


def test_exact_pairs_are_reused_only_for_same_threshold(
    spark, data_dir, library, output_dir
):
    replicas.exact_similarity_join(spark, data_dir, output_dir, tau=0.9)
    mtimes_before = get_file_mtimes(output_dir)
    assert (
        replicas.exact_similarity_join(spark, data_dir, output_dir, tau=0.9).count() > 0
    )
    assert get_file_mtimes(output_dir) == mtimes_before
    recomputed_df = replicas.exact_similarity_join(
        spark, data_dir, output_dir, tau=0.85
    )
    assert_same_rows(recomputed_df, flat(library.pairs(0.85)))


def test_ground_truth_includes_all_pairs_passing_size_filter(
    spark, data_dir, incoming, output_dir
):
    sample = incoming.fraction(15)
    histogram = Counter()
    for a, b in sample.pairs(0):
        small, large = sorted((set(sample.sets[a]), set(sample.sets[b])), key=len)
        if 5 * len(small) >= 4 * len(large):
            histogram[100 * len(small & large) // len(small | large)] += 1
    expected = [
        (percent, num_pairs, len(sample)) for percent, num_pairs in histogram.items()
    ]
    assert_same_rows(replicas.truth_pairs_store(spark, data_dir, output_dir), expected)

    mtimes_before = get_file_mtimes(output_dir)
    assert_same_rows(replicas.truth_pairs_store(spark, data_dir, output_dir), expected)
    assert get_file_mtimes(output_dir) == mtimes_before
    with pytest.raises(InputError, match="sample limit"):
        replicas.truth_pairs_store(spark, data_dir, limit=50_001)
