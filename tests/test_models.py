"""Tests for MinHash models, model persistence and MLlib compatibility."""

from pathlib import Path

import pytest
from pyspark.ml.feature import MinHashLSH, MinHashLSHModel

from tests import brute_force, odd_rows
from tests.helpers import (
    assert_same_rows,
    make_collection,
    to_sorted_rows,
    get_file_mtimes,
)
from twinprint.operators.minhash import MinHashModel
from twinprint.operators.vectors import with_features
from twinprint.plans import hashing


@pytest.fixture(scope="module")
def on_thresholds(spark):
    return make_collection(
        spark, {row["id"]: row["bits"] for row in odd_rows.fingerprints()[:8]}
    )


@pytest.fixture(scope="module")
def vectors(on_thresholds):
    return with_features(on_thresholds.molecules)


@pytest.fixture(scope="module")
def mllib_model(vectors) -> MinHashLSHModel:
    estimator = MinHashLSH(
        inputCol="features", outputCol="hashes", numHashTables=16, seed=42
    )
    return estimator.fit(vectors)


def test_sets_round_trip_through_feature_vectors(vectors):
    rows = vectors.collect()
    assert [
        row.features.toArray().nonzero()[0].tolist() == row.bits for row in rows
    ] == [True] * 8


def test_missing_model_is_fitted_once_then_loaded(spark, data_dir, library, output_dir):
    models = {
        r["nht"]: r["rand_coefficients"]
        for r in brute_force.read(data_dir, "hash_models")
    }
    models[64] = MinHashModel.fit(spark, 64).flat()
    expected = []
    for nht, coefficients in models.items():
        origin = "fitted" if nht == 64 else "loaded"
        for table_no, (a, b) in enumerate(
            zip(coefficients[::2], coefficients[1::2], strict=True)
        ):
            buckets = {
                brute_force.min_hash(bits, a, b) for bits in set(library.sets.values())
            }
            expected.append((nht, table_no, origin, a, b, len(buckets)))
    assert_same_rows(hashing.load_or_fit_models(spark, data_dir, output_dir), expected)

    mtimes_before = get_file_mtimes(output_dir)
    rerun_df = hashing.load_or_fit_models(spark, data_dir, output_dir)
    assert to_sorted_rows(rerun_df.select("origin").distinct()) == [("loaded",)]
    assert get_file_mtimes(output_dir) == mtimes_before
