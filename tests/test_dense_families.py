"""Tests that reports on dense families match brute force without materializing all links."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.helpers import make_analogue_families, assert_same_rows, run_sql
from twinprint.plans import chemistry, chemistry_sql, clusters, clusters_sql
from twinprint.sources.scratch import scratch_path, scratch_scope

pytestmark = pytest.mark.usefixtures("small_blocks")


def write_library(molecules: brute_force.Molecules, directory: Path) -> str:
    placeholders = {"smiles": "", "scaffold": ""}
    rows = [
        {
            "id": m,
            "bits": bits,
            "sa_label": m % 3,
            "sa_score": m % 11 / 2,
            **placeholders,
        }
        for m, bits in molecules.sets.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), directory / "fingerprints.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def touching() -> brute_force.Molecules:
    """Build a chain of dense families whose peripheral molecules match only some members."""
    return make_analogue_families(seed=8, families=3, size=110, edits=9)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (clusters.cluster_cohesion, clusters_sql.CLUSTER_COHESION),
        (chemistry.label_agreement, chemistry_sql.LABEL_AGREEMENT),
        (chemistry.replica_bit_effects, chemistry_sql.REPLICA_BIT_EFFECTS),
    ],
    ids=["cohesion", "agreement", "bit_effects"],
)
def test_reports_match_reference_sql(spark, touching, tmp_path, job, statement):
    assert_same_rows(
        job(spark, write_library(touching, tmp_path)), run_sql(statement, tmp_path)
    )


def test_leader_selection_matches_brute_force(spark, touching, tmp_path):
    expected = brute_force.assign_leaders(touching.pairs(0.8), touching.sets)
    actual_df = clusters.leader_selection(spark, write_library(touching, tmp_path))
    assert_same_rows(
        actual_df, [(mol_id, *assignment) for mol_id, assignment in expected.items()]
    )


@pytest.mark.parametrize(
    "job",
    [
        clusters.cluster_cohesion,
        clusters.leader_selection,
        chemistry.label_agreement,
    ],
)
def test_scratch_tables_do_not_materialize_all_links(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr("twinprint.operators.buckets.SETS_PER_BLOCK", 200)
    size = 1500
    family = brute_force.Molecules({m: (*range(40), 100 + m) for m in range(size)})
    with scratch_scope(spark):
        job(spark, write_library(family, tmp_path)).collect()
        scratch_dir = Path(scratch_path(spark, "any").removeprefix("file:")).parent
        files = list(map(pq.read_metadata, scratch_dir.glob("**/part-*.parquet")))
    link_files = [
        f for f in files if {"set_id_b", "dst", "other_set_id"} & {*f.schema.names}
    ]
    assert size - 1 <= sum(file.num_rows for file in link_files) < 50 * size
    # The remaining rows are mostly bucket entries, over 100 per set for this data.
    assert sum(file.num_rows for file in files) < 300 * size
