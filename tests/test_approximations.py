"""Tests for estimates, approximate neighbors and ML models, on enough data to measure accuracy."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import make_collection, to_sorted_rows, get_file_mtimes
from twinprint.operators import estimates, learning
from twinprint.operators.covering import CoveringScheme
from twinprint.plans import chemistry, lookups, profiling, replicas
from twinprint.sources.tables import create_report_df


@pytest.fixture(scope="module")
def larger_dir(request, samples) -> str:
    return request.config.getoption("--tables") or str(samples / "sf0.01")


@pytest.fixture(scope="module")
def larger(larger_dir) -> brute_force.Molecules:
    return brute_force.library(larger_dir)


def assert_valid_neighbor_lists(
    rows: list[tuple], matches: brute_force.Pairs, k: int
) -> None:
    assert all(matches[a, b] == similarity for a, b, similarity in rows)
    assert len(set(rows)) == len(rows)
    assert max(Counter(a for a, _, _ in rows).values()) <= k
    expected = brute_force.top_k_matches(matches, k)
    missing = expected - {(a, b) for a, b, _ in rows}
    assert len(missing) <= 0.1 * len(expected)
    assert all(matches[pair] < 1 for pair in missing)


def test_neighbor_graph(spark, larger_dir, larger):
    matches = {(a, b): s for (a, b), s in larger.matches(larger, 0.6).items() if a != b}
    rows = to_sorted_rows(replicas.approx_neighbor_graph(spark, larger_dir))
    assert_valid_neighbor_lists(rows, matches, 5)


def test_probe_index_is_built_once(spark, data_dir, library, output_dir):
    rows = to_sorted_rows(lookups.approx_probe_neighbors(spark, data_dir, output_dir))
    assert_valid_neighbor_lists(
        rows, brute_force.probes(data_dir).matches(library, 0.6), 25
    )
    initial_mtimes = get_file_mtimes(output_dir)
    assert (
        to_sorted_rows(lookups.approx_probe_neighbors(spark, data_dir, output_dir))
        == rows
    )
    assert get_file_mtimes(output_dir) == initial_mtimes


def test_pair_estimate_is_exact_for_small_library(spark, data_dir, library):
    expected = [
        (tau, len(library), len(library.pairs(tau))) for tau in (0.80, 0.90, 0.95)
    ]
    assert to_sorted_rows(replicas.estimate_replica_pairs(spark, data_dir)) == expected


def test_sampled_pair_estimate_is_within_tolerance(spark, larger):
    collection = make_collection(spark, larger.sets)
    counts = estimates.estimate_pair_counts(collection, [0.8], first_draw=1000)
    assert counts[0.8] == pytest.approx(len(larger.pairs(0.8)), rel=0.2)


def test_search_workload_matches_exact_search_buckets(spark, data_dir, library):
    collection = make_collection(spark, library.sets)
    num_sets = len(set(library.sets.values()))
    for tau, *metrics in to_sorted_rows(
        replicas.exact_search_workload(spark, data_dir)
    ):
        keys_df = collection.sets.select(
            CoveringScheme(collection.profile, tau).keys("bits")
        )
        bucket_sizes = Counter(
            key for (keys,) in keys_df.collect() for key in keys
        ).values()
        comparisons = sum(size * (size - 1) // 2 for size in bucket_sizes)
        fraction = pytest.approx(comparisons / (num_sets * (num_sets - 1) / 2))
        assert metrics == [
            num_sets,
            sum(bucket_sizes),
            max(bucket_sizes),
            comparisons,
            fraction,
        ]


def test_background_quantiles(spark, larger_dir, larger):
    similarities = larger.similarities(larger)[np.triu_indices(len(larger), 1)]
    rows = to_sorted_rows(profiling.background_similarity_quantiles(spark, larger_dir))
    assert [percentile for percentile, _ in rows] == [5, 25, 50, 75, 95, 99]
    for percentile, estimate in rows:
        assert 100 * np.mean(similarities < estimate) <= percentile + 0.5
        assert 100 * np.mean(similarities <= estimate) >= percentile - 0.5


@pytest.mark.parametrize(
    ("sets", "expected"),
    [({1: [1]}, [None, None]), ({1: [1], 2: [1, 2], 3: [1, 2, 3, 4]}, [0.25, 0.5])],
)
def test_background_quantiles_for_tiny_library(spark, sets, expected):
    quantiles_df = estimates.background_quantiles(
        make_collection(spark, sets).molecules, [25, 75]
    )
    assert [similarity for _, similarity in to_sorted_rows(quantiles_df)] == expected


def test_scaffold_diversity(spark, larger_dir):
    groups = defaultdict(list)
    for row in brute_force.read(larger_dir, "fingerprints"):
        groups[row["scaffold"]].append(
            (row["smiles"], brute_force.clean_bits(row["bits"]))
        )
    rows = to_sorted_rows(profiling.approx_scaffold_diversity(spark, larger_dir))
    assert {row[0] for row in rows} == groups.keys() - {None}
    for scaffold, row_count, *estimated in rows:
        exact = [
            len(set(values) - {None, ()})
            for values in zip(*groups[scaffold], strict=True)
        ]
        assert row_count == len(groups[scaffold])
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_classifier_auc_on_held_out_molecules(spark, larger_dir, larger):
    pdf = chemistry.sa_label_classifier(spark, larger_dir).toArrow().to_pandas()
    assert sorted(pdf["id"]) == sorted(larger.sets)
    assert (pdf["held_out"] == (pdf["id"] % 5 == 0)).all()
    assert (pdf["predicted_label"] == (pdf["probability"] >= 0.5)).all()
    assert pdf.groupby(pdf["id"].map(larger.sets))["probability"].nunique().max() == 1
    test_pdf = pdf[pdf["held_out"]]
    easy, hard = (
        test_pdf["probability"][test_pdf["sa_label"] == y].to_numpy() for y in (0, 1)
    )
    assert np.mean(hard[:, None] > easy) >= 0.78


def test_regression_beats_mean_baseline_on_held_out_molecules(
    spark, larger_dir, larger
):
    pdf = chemistry.sa_score_regression(spark, larger_dir).toArrow().to_pandas()
    assert sorted(pdf["id"]) == sorted(larger.sets)
    assert pdf["predicted_score"].between(1, 10).all()
    test_pdf = pdf[pdf["held_out"]]
    training_mean = pdf[~pdf["held_out"]]["sa_score"].mean()

    def rmse(prediction) -> float:
        return ((test_pdf["sa_score"] - prediction) ** 2).mean() ** 0.5

    assert rmse(test_pdf["predicted_score"]) <= 0.8 * rmse(training_mean)


def test_held_out_molecules_are_excluded_from_training(spark):
    rows = [(5, [1], 1, 9.0), (10, [2], 0, 2.0), (11, [3], None, None)]
    df = create_report_df(
        spark, rows, "id long, bits array<int>, sa_label int, sa_score double"
    )
    assert (
        to_sorted_rows(learning.predict_labels(df).select("probability"))
        == [(0.5,)] * 3
    )
    assert (
        to_sorted_rows(learning.predict_scores(df).select("predicted_score"))
        == [(5.5,)] * 3
    )
