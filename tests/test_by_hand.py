"""Tests for jobs against hand-computed results on a five-molecule library.

Molecules 1 and 2 are duplicates, 3 shares 18 of their 20 bits, 4 shares 15 of those, 5 shares none.
"""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, to_sorted_rows
from twinprint import catalog
from twinprint.plans import clusters, replicas
from twinprint.sources.store import Store

TIMES = [datetime(2024, 3, 1, 10), datetime(2024, 3, 2, 8), datetime(2024, 3, 2, 10)]
SIXTEEN_BITS = ",".join(map(str, range(16)))

TABLES = {
    "fingerprints": {
        "id": [1, 2, 3, 4, 5],
        "bits": [range(20), range(20), range(18), range(15), range(100, 110)],
        "smiles": "ABCDE",
        "scaffold": "xxyyz",
        "sa_label": [0, 1, 0, None, 1],
        "sa_score": [2, 4, 5, None, 9],
    },
    "suspect_pairs": {
        "id_a": [2, 1, 1, 5, 1],
        "id_b": [1, 2, 4, 5, 9],
        "screen": "stsst",
    },
    "probes": {"probe_id": [7], "smiles": "P", "bits": [range(16)]},
    "submissions": {
        "submission_id": [11, 12, 13],
        "id": [6, 2, 7],
        "bits": [range(16), None, range(16)],
        "withdrawn": [False, True, False],
        "submitted_at": TIMES,
        "received_at": TIMES,
        "lab": "ppq",
    },
}

EXPECTED_RESULTS = {
    "replica_clusters": [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 1)],
    "cluster_cohesion": [(1, 4, 4, 4 / 6, 0.75, 2)],
    "leader_selection": [
        (1, 3, 0.9),
        (2, 3, 0.9),
        (3, 3, 1.0),
        (4, 3, 5 / 6),
        (5, 5, 1.0),
    ],
    "true_duplicate_counts": [
        (0.80, 5, 2, 1, 4, 3, 0.6),
        (0.90, 5, 3, 1, 3, 2, 0.4),
        (0.95, 5, 4, 1, 2, 1, 0.2),
    ],
    "nearest_replica": [
        (1, 2, 2, 1.0),
        (2, 2, 1, 1.0),
        (3, 3, 1, 0.9),
        (4, 1, 3, 5 / 6),
        (5, 0, None, None),
    ],
    "identical_fingerprint_groups": [(1, 2, 20, 2, 1)],
    "label_agreement": [
        (0.80, 4, 3, 1, 1 / 3, 2.0),
        (0.90, 3, 3, 1, 1 / 3, 2.0),
        (0.95, 1, 1, 0, 0.0, 2.0),
    ],
    "label_conflicts": [(1, 2, 1.0, 2.0), (3, 2, 0.9, -1.0)],
    "neighbor_score_fill": [(4, 1, 5.0)],
    "replica_bit_effects": [(18, 2, 0, 2, 3.0, 5.0), (19, 2, 0, 2, 3.0, 5.0)],
    "scaffold_replica_summary": [
        ("x", 2, 2, 1, 2, 1 / 3),
        ("y", 2, 2, 1, 2, 1 / 3),
        ("z", 1, 0, 0, 0, 0.0),
    ],
    "scaffold_hops": [("x", "y", 2, 0.9, 1, 3)],
    "scaffold_top_pairs": [("x", 1, 1, 2, 1.0), ("y", 1, 3, 4, 5 / 6)],
    "canonical_suspect_pairs": [
        (1, 2, "1_2", 2, 2),
        (1, 4, "1_4", 1, 1),
        (1, 9, "1_9", 1, 1),
    ],
    "score_suspect_pairs": [
        (1, 2, "A", "B", 20, 20, 1.0, 0.0, 1.0),
        (1, 4, "A", "D", 20, 15, 0.75, 0.25, 0.75),
        (1, 9, "A", None, 20, 0, None, None, None),
    ],
    "unflagged_replicas": [(1, 3, 0.9), (2, 3, 0.9)],
    "probe_range_search": [
        (7, 1, "A", 0.8),
        (7, 2, "B", 0.8),
        (7, 3, "C", 16 / 18),
        (7, 4, "D", 15 / 16),
    ],
    "probe_top_neighbors": [
        (7, 1, 4, 15 / 16),
        (7, 2, 3, 16 / 18),
        (7, 3, 1, 0.8),
        (7, 4, 2, 0.8),
    ],
    "stream_ingest": [
        (11, 6, "accepted", SIXTEEN_BITS, 16),
        (12, 2, "withdrawal", None, None),
        (13, 7, "accepted", SIXTEEN_BITS, 16),
    ],
    "stream_library_screen": [(11, 4, 4, 15 / 16), (13, 4, 4, 15 / 16)],
    "stream_recent_pairs": [(11, 13, 1.0, False)],
    "redundancy_history": [
        (date(2024, 3, day), tau, 6, pairs, pairs / 6)
        for day, counts in ((1, (8, 4, 1)), (2, (9, 4, 1)))
        for tau, pairs in zip((0.80, 0.90, 0.95), counts, strict=True)
    ],
}


@pytest.fixture(scope="module")
def five(samples, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("five")
    for name, columns in TABLES.items():
        schema = pq.read_schema(samples / "sf0.001" / f"{name}.parquet")
        rows = [
            dict(zip(columns, row, strict=True))
            for row in zip(*columns.values(), strict=True)
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_expected_result(spark, five, name):
    assert_same_rows(catalog.jobs()[name](spark, five), EXPECTED_RESULTS[name])


def test_removed_molecules_are_stored_with_their_representatives(
    spark, five, output_dir
):
    deduped_df = clusters.deduplicated_library(spark, five, output_dir, tau=0.9)
    assert to_sorted_rows(deduped_df["id", "removed"]) == [(1, 2), (4, 0), (5, 0)]
    removed_df = Store.open(spark, output_dir).table("removed_molecules").read()
    assert to_sorted_rows(removed_df) == [(2, 1), (3, 1)]


def test_top_duplicates_overwrites_with_single_file_per_threshold(
    spark, five, output_dir
):
    table = Store.open(spark, output_dir).table("top_duplicates/tau_095")
    table.publish(spark.range(9))
    replicas.top_duplicates(spark, five, output_dir)
    assert to_sorted_rows(table.read()) == [(1, 1, 2, "A", "B", 1.0)]
    assert len(list(Path(table.current().removeprefix("file:")).glob("part-*"))) == 1
