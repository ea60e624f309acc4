"""Incrementally maintained library views match a full rebuild."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force
from tests.helpers import assert_same_rows, to_sorted_rows, run_sql, get_file_mtimes
from twinprint.plans import updates, updates_sql
from twinprint.plans.inputs import library_molecules
from twinprint.sources.store import Store
from twinprint.sources.tables import read_table
from twinprint.stages.history import LibraryHistory
from twinprint.stages.upkeep import IncrementalLibrary


def test_merge_is_order_independent_and_idempotent(spark, data_dir):
    merged_rows = to_sorted_rows(run_sql(updates_sql.LIBRARY_UPSERT, data_dir))
    expected = brute_force.Molecules(
        {m: tuple(map(int, bits.split(","))) for m, bits, *_ in merged_rows}
    )
    library = IncrementalLibrary(Store.open(spark), library_molecules(spark, data_dir))
    pairs = library.pair_view(0.8)
    clusters = library.cluster_view(0.9)
    submissions = read_table(spark, data_dir, "submissions")

    library.merge(submissions.where("pmod(submission_id, 2) = 0"))
    clusters.refresh()
    library.merge(submissions.where("pmod(submission_id, 2) = 1"))
    clusters.refresh()
    assert not pairs.refresh().isEmpty()
    library.merge(submissions)
    assert pairs.refresh().isEmpty()

    expected_sets = [
        (molecule_id, list(bits)) for molecule_id, bits in expected.sets.items()
    ]
    assert_same_rows(library.molecules()["id", "bits"], expected_sets)
    assert_same_rows(pairs.read(), brute_force.flat(expected.pairs(0.8)))
    components = brute_force.find_components_and_hops(
        expected.pairs(0.9), expected.sets
    )
    assert_same_rows(
        clusters.read(),
        [(molecule_id, root) for molecule_id, (root, _) in components.items()],
    )


def test_merged_changes_persist_after_library_overwrite(
    spark, samples, tmp_path, output_dir
):
    def write_input(name: str, bits_by_id: dict[int, range | None]) -> None:
        rows = [
            {
                "id": m,
                "submission_id": m,
                "bits": bits and list(bits),
                "withdrawn": not bits,
            }
            for m, bits in bits_by_id.items()
        ]
        schema = pq.read_schema(samples / "sf0.001" / f"{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")

    def run_incremental_jobs() -> list[list[tuple]]:
        jobs = updates.incremental_pair_refresh, updates.incremental_clusters
        return [to_sorted_rows(job(spark, str(tmp_path), output_dir)) for job in jobs]

    write_input(
        "fingerprints", {1: range(10), 2: range(10), 3: range(50, 60), 4: range(50, 60)}
    )
    write_input("submissions", {2: None, 5: range(9)})
    run_incremental_jobs()
    write_input("fingerprints", {1: range(10), 2: range(10), 4: range(50, 60)})
    write_input("submissions", {6: range(50, 59)})
    pair_changes, cluster_changes = run_incremental_jobs()
    assert pair_changes == [(3, 4, 1.0, None, "removed"), (4, 6, None, 0.9, "added")]
    assert cluster_changes == [(3, 3, None), (4, 3, 4), (6, None, 4)]
    merged_df = updates.library_upsert(spark, str(tmp_path), output_dir)["id", "status"]
    assert to_sorted_rows(merged_df) == [
        (1, "kept"),
        (4, "kept"),
        (5, "added"),
        (6, "added"),
    ]


def test_history_is_idempotent_and_supports_point_in_time_reads(
    spark, data_dir, output_dir
):
    history = LibraryHistory(
        Store.open(spark, output_dir), library_molecules(spark, data_dir)
    )
    submissions = read_table(spark, data_dir, "submissions")
    history.record(submissions.where("pmod(submission_id, 2) = 1"))
    history.record(submissions)
    mtimes_before = get_file_mtimes(output_dir)
    history.record(submissions)
    assert get_file_mtimes(output_dir) == mtimes_before

    initial_rows = [
        (m, list(bits)) for m, bits in brute_force.library(data_dir).sets.items()
    ]
    merged_rows = to_sorted_rows(run_sql(updates_sql.LIBRARY_UPSERT, data_dir))
    final_rows = [(m, list(map(int, bits.split(",")))) for m, bits, *_ in merged_rows]
    assert_same_rows(history.molecules_on(date(1900, 1, 1)), initial_rows)
    assert_same_rows(history.molecules_on(date.max), final_rows)
    expected = run_sql(updates_sql.REDUNDANCY_HISTORY, data_dir)
    assert_same_rows(history.redundancy([0.8, 0.9, 0.95]), expected)
