"""Tests that searches using packed joins match brute force while reducing shuffle size."""

import logging
import random

import numpy as np
import pytest

from tests.brute_force import Molecules, flat
from tests.helpers import (
    make_analogue_families,
    assert_same_rows,
    make_collection,
    to_sorted_rows,
)
from twinprint.cost import measure_cost
from twinprint.functions.vectorized import delta_decode, delta_encode
from twinprint.operators import changes, minhash, parcels
from twinprint.operators.collection import Collection, Profile
from twinprint.operators.covering import CoveringScheme
from twinprint.operators.molecules import resolve_molecules
from twinprint.operators.neighbors import neighbor_banding
from twinprint.operators.pairs import cross_pairs, molecule_pairs
from twinprint.operators.search import link_sets, match_sets
from twinprint.plans.inputs import load_library, load_library_sets
from twinprint.sources import scratch
from twinprint.sources.tables import create_report_df


def make_random_molecules(seed: int, count: int, popcount: int = 60) -> Molecules:
    rng = random.Random(seed)
    return Molecules(
        {m: tuple(sorted(rng.sample(range(2048), popcount))) for m in range(count)}
    )


@pytest.fixture
def in_bulk(monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 10)


def test_over_budget_banding_is_used_when_covering_needs_many_keys(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(minhash, "BUCKET_BUDGET", 0)
    collection = make_collection(spark, make_random_molecules(1, 50, popcount=100).sets)
    with caplog.at_level(logging.INFO, "twinprint"):
        link_sets(collection, 0.6, neighbor_banding(spark, 0.6))
    assert "on banding keys" in caplog.text


@pytest.mark.parametrize("tau", [0.6, 0.8])
def test_tiled_packed_join_returns_each_pair_exactly_once(
    spark, small_blocks, monkeypatch, tau
):
    monkeypatch.setattr(parcels, "BLOCKS_TOGETHER", 1)
    left = make_analogue_families(seed=3, families=2, size=70, edits=14)
    right = make_analogue_families(seed=4, families=2, size=70, edits=14)
    sizes = (1, 2, 96, 119, 120, 150, 560, 700, 2048)
    left.sets |= {(-1) ** n * (2**63 - n): tuple(range(n)) for n in sizes}
    right.sets |= {10_000 + n: tuple(range(n)) for n in sizes}
    queries = make_collection(spark, left.sets)
    targets = make_collection(spark, right.sets)
    self_join_df = molecule_pairs(link_sets(queries, tau), queries.members)
    assert_same_rows(self_join_df, flat(left.pairs(tau)))
    matches_df = cross_pairs(
        match_sets(queries, targets, tau), queries.members, targets.members
    )
    assert_same_rows(
        matches_df["id_a", "id_b", "similarity"], flat(left.matches(right, tau))
    )


def test_large_dissimilar_sets_produce_no_candidates(spark):
    outliers = {
        -1 - m: bits
        for m, bits in make_random_molecules(2, 40, popcount=700).sets.items()
    }
    collection = make_collection(spark, make_random_molecules(3, 1000).sets | outliers)
    join = parcels.PackedJoin(
        CoveringScheme(collection.profile, 0.8), collection.profile, 0.8
    )
    assert join.within(collection.sets, None).isEmpty()


def test_search_shuffle_bytes_per_key_are_bounded(spark, in_bulk):
    collection = make_collection(spark, make_random_molecules(4, 6000).sets)
    num_keys = CoveringScheme(collection.profile, 0.8).key_count(collection.profile)
    _, cost = measure_cost(spark, "search", lambda: link_sets(collection, 0.8).count())
    assert 0 < cost.shuffle_write_bytes < 16 * num_keys


def test_delta_encoding_round_trips_and_preserves_sort_order(spark):
    sets = [
        [0],
        [0, 1],
        [0, 255],
        [0, 256],
        [127],
        [128],
        [254, 2047],
        [255],
        [510],
        [2047],
    ]
    sets_df = create_report_df(
        spark, [[bits] for bits in reversed(sets)], "bits array<int>"
    )
    encoded_df = sets_df.select(delta_encode("bits").alias("gaps")).orderBy("gaps")
    assert [
        bits for (bits,) in encoded_df.select(delta_decode("gaps")).collect()
    ] == sets
    assert to_sorted_rows(encoded_df.limit(2)) == [(b"\x00",), (b"\x00\x01",)]


def test_key_count_per_set_is_constant_up_to_30_million_sets():
    keys_per_set = set()
    for num_sets in (50_000, 500_000, 5_000_000, 30_000_000):
        position_counts = (0.9 * num_sets / np.arange(1, 2049) ** 0.55).astype(np.int64)
        profile = Profile(num_sets * (np.arange(2049) == 80), position_counts)
        keys_per_set.add(CoveringScheme(profile, 0.8).key_count(profile) / num_sets)
    assert keys_per_set == {21}


def test_load_library_sets_matches_full_library_load(spark, data_dir):
    assert_same_rows(
        load_library_sets(spark, data_dir).sets, load_library(spark, data_dir).sets
    )


def test_cross_library_shuffle_bytes_per_key_are_bounded(spark, in_bulk):
    queries, targets = (
        make_collection(spark, make_random_molecules(seed, 3000).sets)
        for seed in (5, 6)
    )
    scheme = CoveringScheme(queries.profile, 0.8)
    num_keys = scheme.key_count(queries.profile) + scheme.key_count(targets.profile)
    _, cost = measure_cost(
        spark, "match", lambda: match_sets(queries, targets, 0.8).count()
    )
    assert 0 < cost.shuffle_write_bytes < 16 * num_keys


def test_molecule_and_set_grouping_shuffle_bytes_are_bounded(spark):
    df = make_collection(spark, make_random_molecules(7, 3000).sets).molecules
    size, cost = measure_cost(
        spark, "grouping", lambda: Collection(resolve_molecules(df)).size
    )
    assert size == 3000
    assert 0 < cost.shuffle_write_bytes < 2 * 100 * size


def test_ledger_merge_shuffle_bytes_are_bounded(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    sets = {
        m: list(bits) for m, bits in make_random_molecules(8, 3000).sets.items()
    } | {-1: None}
    ledger_df = changes.init_ledger(
        create_report_df(session, sets.items(), "id long, bits array<int>")
    )
    base_schema = (
        "id long, submitted_at timestamp, submission_id long, withdrawn boolean"
    )
    updates_df = create_report_df(
        session, [(0, None, 1, False, [7])], f"{base_schema}, bits array<int>"
    )
    merged_df = changes.merge_submissions(ledger_df, updates_df)["id", "bits"]
    rows, cost = measure_cost(session, "merge", merged_df.collect)
    assert dict(rows) == sets | {0: [7]}
    assert 0 < cost.shuffle_write_bytes < 110 * len(sets)
