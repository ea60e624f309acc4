"""Jobs return the expected rows within their shuffle and storage size budgets."""

import base64
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, make_collection, get_file_mtimes
from twinprint.cost import measure_cost
from twinprint.operators import changes, families, labels, minhash, scaffolds
from twinprint.operators.collection import Collection
from twinprint.operators.covering import CoveringScheme
from twinprint.operators.pairs import first_members, salted_join_pair_molecules
from twinprint.operators.parcels import PackedJoin
from twinprint.plans.inputs import load_library_sets
from twinprint.sources import scratch
from twinprint.sources.store import Store
from twinprint.sources.tables import create_report_df
from twinprint.stages.history import LibraryHistory


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and shuffle write bytes."""
    result, cost = measure_cost(spark, "volume", action)
    return result, cost.shuffle_write_bytes


def test_prepared_library_is_reused_until_input_files_change(
    spark, tmp_path, output_dir
):
    def append_row(*row):
        df = create_report_df(spark, [row], "id long, bits array<int>")
        df.write.parquet(f"{tmp_path}/fingerprints.parquet", mode="append")

    def prepare_library():
        return load_library_sets(spark, str(tmp_path), output_dir).sets[
            "set_id", "copies"
        ]

    append_row(1, [5])
    prepare_library()
    mtimes_before = get_file_mtimes(output_dir)
    assert prepare_library().collect() == [(1, 1)]
    assert mtimes_before and get_file_mtimes(output_dir) == mtimes_before
    append_row(2, [5])
    assert prepare_library().collect() == [(1, 2)]


def test_pair_matching_multiple_join_keys_is_shuffled_as_one_row(spark):
    library = make_collection(spark, {m: [*range(60), 100 + m] for m in range(400)})
    join = PackedJoin(
        CoveringScheme(library.profile, 0.8, depth=1), library.profile, 0.8
    )
    pair_count, shuffle_bytes = measure_shuffle_bytes(
        spark, join.within(library.sets, None).count
    )
    assert pair_count == 400 * 399 // 2
    assert 0 < shuffle_bytes < 14 * pair_count


def make_unrelated_molecules(spark, popcount: int, scaffold_bytes: int = 4):
    """Generate random molecules with ids 0 to 499, where only the first two are duplicates."""
    rows = []
    for molecule_id in range(500):
        rng = random.Random(max(molecule_id, 1))
        # Synthetic data: use random text as the scaffold so that it does not compress.
        scaffold = base64.b64encode(rng.randbytes(scaffold_bytes * 3 // 4)).decode()
        rows.append(
            (molecule_id, sorted(rng.sample(range(2048), popcount)), scaffold, 2.0)
        )
    return create_report_df(
        spark, rows, "id long, bits array<int>, scaffold string, sa_score double"
    )


def stored_bytes(directory) -> int:
    return sum(path.stat().st_size for path in get_file_mtimes(directory))


def test_molecules_are_stored_in_compact_form(spark, output_dir):
    molecules = make_unrelated_molecules(spark, 400)["id", "bits"]
    library = Collection(molecules, store=Store.open(spark, output_dir))
    assert_same_rows(library.molecules, molecules)
    assert 0 < stored_bytes(output_dir) < 450 * 500


@pytest.fixture(scope="module")
def plain(spark):
    """Return a session with auto-broadcast disabled, so joins shuffle as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_flagged_pair_join_shuffles_compact_fingerprints(plain):
    molecules = make_unrelated_molecules(plain, 400)["id", "bits"]
    flagged_pairs = create_report_df(plain, [(1, 2), (2, 999)], "id_a long, id_b long")
    joined_df = salted_join_pair_molecules(flagged_pairs, molecules, "left")[
        "bits_a", "bits_b"
    ]
    rows, shuffle_bytes = measure_shuffle_bytes(plain, joined_df.collect)
    bits_by_id = dict(molecules.collect())
    assert_same_rows(rows, [(bits_by_id[1], bits_by_id[2]), (bits_by_id[2], None)])
    assert 0 < shuffle_bytes < 2 * 500 * 500


def test_cluster_join_shuffles_compact_fingerprints(plain):
    library = Collection(make_unrelated_molecules(plain, 400))
    clustered_df = families.cluster_sets(
        library, create_report_df(plain, [(0, 2)], "src long, dst long")
    )
    rows, shuffle_bytes = measure_shuffle_bytes(
        plain, clustered_df["bits", "cluster_size"].collect
    )
    assert_same_rows(rows, library.sets.selectExpr("bits", "if(set_id <= 2, 3, 1)"))
    assert 0 < shuffle_bytes < 500 * 500


def test_history_replay_shuffles_compact_fingerprints(spark):
    molecules = make_unrelated_molecules(spark, 400)["id", "bits"]
    versions = LibraryHistory(Store.open(spark), molecules).versions()
    rows, shuffle_bytes = measure_shuffle_bytes(spark, versions["id", "bits"].collect)
    assert_same_rows(rows, molecules)
    assert 0 < shuffle_bytes < 500 * 500


def test_scaffold_summary_avoids_extra_join_for_counts(plain):
    library = Collection(make_unrelated_molecules(plain, 20, scaffold_bytes=8000))
    summary = scaffolds.replica_summary(library, 0.8).drop("scaffold", "within_share")
    rows, shuffle_bytes = measure_shuffle_bytes(plain, summary.collect)
    assert Counter(map(tuple, rows)) == {(2, 2, 1, 0): 1, (1, 0, 0, 0): 498}
    # Each scaffold is shuffled four times; joining the counts back would add a fifth shuffle.
    assert 0 < shuffle_bytes < 4.5 * 8000 * 500


def test_label_aggregate_join_shuffles_compact_fingerprints(plain):
    library = Collection(make_unrelated_molecules(plain, 400))
    assert library.members.count() == 500
    aggregated, shuffle_bytes = measure_shuffle_bytes(
        plain, lambda: labels._with_set_aggregates(library)
    )
    assert_same_rows(aggregated.sets["bits", "scored"], library.sets["bits", "copies"])
    assert 0 < shuffle_bytes < 500 * 500


def test_bit_effects_store_only_differing_bits(spark):
    rows = [(1, list(range(40)), 3.0), (2, list(range(39)), 2.0)]
    molecules = create_report_df(
        spark, rows, "id long, bits array<int>, sa_score double"
    )
    with scratch.scratch_scope(spark):
        assert_same_rows(labels.bit_effects(molecules, 0.8), [(39, 1, 1, 0, 3.0, 2.0)])
        scratch_dir = Path(
            scratch.scratch_path(spark, "any").removeprefix("file:")
        ).parent
        columns = {
            name
            for path in get_file_mtimes(scratch_dir)
            for name in pq.read_schema(path).names
        }
    assert "set_id_a" in columns
    assert "bits_a" not in columns


def test_evenly_spaced_positions_produce_no_false_positive_candidates(spark):
    rng = random.Random(1)
    positions = [96 * block + offset for block in range(21) for offset in range(4)]
    library = make_collection(spark, {m: rng.sample(positions, 40) for m in range(300)})
    join = PackedJoin(CoveringScheme(library.profile, 0.8), library.profile, 0.8)
    assert join.within(library.sets, None).count() == 0


def test_member_ranking_does_not_shuffle_scaffolds(plain):
    library = Collection(
        make_unrelated_molecules(plain, 20, scaffold_bytes=2000), by=["scaffold"]
    )
    assert library.size == 500
    ranked, shuffle_bytes = measure_shuffle_bytes(
        plain, lambda: first_members(library, 2).collect()
    )
    assert_same_rows(
        ranked, [(0, 0, 2, 1), (1, 0, 2, 2), *((m, m, 1, 1) for m in range(2, 500))]
    )
    assert 0 < shuffle_bytes < 200 * 500


def test_wide_band_buckets_are_grouped_by_compact_keys(spark):
    rng = random.Random(2)
    # The first hash table maps all positions to the same hash.
    model = minhash.MinHashModel.from_flat(
        [0, 7, *rng.sample(range(minhash.HASH_PRIME), 126)]
    )
    sets = make_unrelated_molecules(spark, 20).selectExpr("bits", "1 AS copies")
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, minhash.bucket_sizes(sets, model, 8).collect
    )
    signatures = [
        hashes for (hashes,) in sets.select(model.signature("bits")).collect()
    ]
    expected = Counter(
        (band, *hashes[8 * band :][:8]) for hashes in signatures for band in range(8)
    )
    assert_same_rows(rows, [(*bucket, size) for bucket, size in expected.items()])
    assert 0 < shuffle_bytes < 30 * len(rows)


def test_unique_molecules_skip_member_lookup(plain):
    bits_expr = (
        "if(id < 300, array(0), array(int(id DIV 100), int(1000 + id % 100))) AS bits"
    )
    library = Collection(
        plain.range(10_000).selectExpr("xxhash64(id) AS id", bits_expr)
    )
    expanded_df = library.per_molecule(library.sets)["id", "set_id"]
    rows, shuffle_bytes = measure_shuffle_bytes(plain, expanded_df.collect)
    assert_same_rows(rows, library.members["id", "set_id"])
    assert 0 < shuffle_bytes < 22 * 10_000


def test_unique_molecules_skip_scaffold_aggregation(spark):
    library = Collection(make_unrelated_molecules(spark, 20, scaffold_bytes=2000))
    assert library.members.count() == 500
    groups, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: scaffolds._group_members_by_scaffold(library)
    )
    assert_same_rows(
        groups["id", "molecules"], [(0, 2), *((m, 1) for m in range(2, 500))]
    )
    assert 0 < shuffle_bytes < 100 * 500


def test_smiles_are_stored_compressed(spark, output_dir):
    rng = random.Random(3)
    # Synthetic data: long random chains of four elements.
    rows = [(m, [m], "".join(rng.choices("CNOS", k=1000))) for m in range(500)]
    molecules = create_report_df(spark, rows, "id long, bits array<int>, smiles string")
    assert_same_rows(
        Collection(molecules, store=Store.open(spark, output_dir)).molecules, rows
    )
    assert 0 < stored_bytes(output_dir) < 400 * 500


def test_cluster_refresh_shuffles_compact_fingerprints(plain):
    library = scratch.materialize(make_unrelated_molecules(plain, 400))
    clusters = library.selectExpr("id", "if(id = 1, 0, id) AS cluster_id")
    withdrawn_df = create_report_df(plain, [(0, None)], "id long, bits array<int>")
    args = clusters, withdrawn_df, library.where("id != 0"), 0.9
    rows, shuffle_bytes = measure_shuffle_bytes(
        plain, lambda: changes.cluster_changes(*args).collect()
    )
    assert_same_rows(rows, [(0, 0, None), (1, 0, 1)])
    assert 0 < shuffle_bytes < 2000 * 500
