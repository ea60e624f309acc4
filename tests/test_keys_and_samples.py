"""Tests for surrogate keys derived from SMILES strings and for hash-based sampling."""

import zlib
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, to_sorted_rows
from twinprint.errors import InputError
from twinprint.operators.sampling import sample_bucket_count, random_sample
from twinprint.plans import profiling, screens


def test_fraction_sample_filters_by_structure_hash(spark, data_dir):
    rows = brute_force.read(data_dir, "fingerprints")
    bucketed = [
        (row["id"], row["smiles"], brute_force.bucket(row["smiles"])) for row in rows
    ]
    sampled = [row for row in bucketed if row[2] < 15]
    assert_same_rows(profiling.hash_fraction_sample(spark, data_dir), sampled)
    assert_same_rows(
        profiling.hash_fraction_sample(spark, data_dir, fraction=0), bucketed
    )


@pytest.mark.parametrize(
    ("fraction", "buckets"), [(0.29, 29), (0.07, 7), (0.001, 1), (1.5, 100)]
)
def test_sample_bucket_count_avoids_floating_point_error(fraction, buckets):
    assert sample_bucket_count(fraction) == buckets


def test_surrogate_ids(spark, data_dir):
    ids = defaultdict(set)
    for row in brute_force.read(data_dir, "fingerprints"):
        if row["smiles"] is not None:
            ids[row["smiles"]] |= {row["id"]} - {None}
    checksums = {smiles: zlib.crc32(smiles.encode()) for smiles in ids}
    crc_counts = Counter(checksums.values())
    expected = [
        (
            smiles,
            brute_force.structure_id(smiles),
            crc,
            False,
            crc_counts[crc] > 1,
            len(ids[smiles]),
        )
        for smiles, crc in checksums.items()
    ]
    assert_same_rows(profiling.surrogate_ids(spark, data_dir), expected)


def test_suspect_pairs_in_sample(spark, data_dir, library):
    suspects = {
        frozenset((r["id_a"], r["id_b"]))
        for r in brute_force.read(data_dir, "suspect_pairs")
    }
    for percent in (15, 60):
        pairs = brute_force.flat(library.fraction(percent).pairs(0))
        expected = [pair for pair in pairs if frozenset(pair[:2]) in suspects]
        assert_same_rows(
            screens.suspect_pairs_in_sample(spark, data_dir, percent / 100), expected
        )


def test_evaluation_sample_includes_entire_small_library(spark, data_dir, library):
    expected = [(mol_id, len(bits)) for mol_id, bits in library.sets.items()]
    assert_same_rows(profiling.evaluation_sample(spark, data_dir), expected)


def test_random_sample_is_uniform_and_independent_of_partitioning(spark):
    sampled = to_sorted_rows(random_sample(spark.range(200_000, numPartitions=2)))
    assert sampled == to_sorted_rows(
        random_sample(spark.range(200_000, numPartitions=7))
    )
    assert len(sampled) == pytest.approx(50_000, rel=0.02)
    assert sum(mol_id < 100_000 for (mol_id,) in sampled) == pytest.approx(
        25_000, rel=0.02
    )


@pytest.mark.parametrize("job", [profiling.evaluation_sample])
def test_sample_rejects_excessive_limit_and_empty_input(
    spark, data_dir, empty_dir, job
):
    with pytest.raises(InputError, match="sample limit"):
        job(spark, data_dir, limit=50_001)
    with pytest.raises(InputError, match="no molecules"):
        job(spark, empty_dir)
