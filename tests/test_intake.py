"""Tests for ingesting the wide input table into the working set."""

import logging
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests import brute_force, odd_rows
from tests.helpers import assert_same_rows, to_sorted_rows, get_file_mtimes
from twinprint.errors import InputError
from twinprint.operators.sampling import structure_sample
from twinprint.plans import preparation
from twinprint.sources.store import Store
from twinprint.sources.tables import create_report_df
from twinprint.sources.wide import read_sparse
from twinprint.stages.intake import IngestionPipeline, merge_molecules_by_id


@pytest.fixture(scope="module")
def odd_table(samples) -> pa.Table:
    schema = pq.read_schema(samples / "sf0.001" / "molecules.parquet")
    return pa.Table.from_pylist(odd_rows.molecules()[:10], schema)


def write(table: pa.Table, directory) -> str:
    pq.write_table(table, directory / "molecules.parquet", row_group_size=4)
    return str(directory / "molecules.parquet")


def position_lists(table: pa.Table) -> list[tuple]:
    def find_positions(row, predicate):
        return [
            position for position in range(2048) if predicate(row[f"bit_{position}"])
        ]

    predicates = (
        bool,
        lambda value: value not in (0, 1, None),
        lambda value: value is None,
    )
    return [
        (row["smiles"], *(find_positions(row, p) for p in predicates))
        for row in table.to_pylist()
    ]


def test_working_set_is_written_once_and_logs_dropped_rows(
    spark, data_dir, incoming, output_dir, caplog
):
    source_row_counts = Counter(
        row[0] for row in brute_force.read_valid_wide_rows(data_dir)
    )
    expected = [
        (
            m,
            incoming.smiles[m],
            ",".join(map(str, bits)),
            len(bits),
            source_row_counts[m],
        )
        for m, bits in incoming.sets.items()
    ]
    with caplog.at_level(logging.WARNING, "twinprint"):
        assert_same_rows(
            preparation.prepare_working_set(spark, data_dir, output_dir), expected
        )
    assert "all-zero" in caplog.text

    mtimes_before = get_file_mtimes(output_dir)
    assert_same_rows(
        preparation.prepare_working_set(spark, data_dir, output_dir), expected
    )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_working_set_is_reused_only_for_identical_settings(spark, data_dir, incoming):
    expected = []
    for run_no, percent in enumerate((15, 50, 15, 100), start=1):
        sets = incoming.fraction(percent).sets.values()
        expected.append(
            (run_no, percent / 100, run_no == 3, len(sets), sum(map(len, sets)))
        )
    assert_same_rows(preparation.stage_reuse_by_settings(spark, data_dir), expected)


def test_bit_positions_are_parsed_from_column_names(spark, odd_table, tmp_path):
    reversed_columns = odd_table.column_names[::-1]
    new_names = [name.removeprefix("bit_").upper() for name in reversed_columns]
    renamed = odd_table.select(reversed_columns).rename_columns(new_names)
    sparse_df = read_sparse(spark, write(renamed, tmp_path), "")
    assert_same_rows(sparse_df.drop("sa_score", "sa_label"), position_lists(odd_table))


def test_sample_filter_runs_between_scan_and_bit_assembly(
    spark, odd_table, tmp_path, capsys
):
    structure_sample(read_sparse(spark, write(odd_table, tmp_path)), 0.15).explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("AS cells") < plan.index("Filter") < plan.index("FileScan parquet")
    )
    assert "Arrow" not in plan


@pytest.mark.parametrize("ansi", [True, False])
def test_non_integer_ids_stay_distinct_on_hash_collision(spark, monkeypatch, ansi):
    monkeypatch.setattr(
        "twinprint.stages.intake.structure_id", lambda _: xxhash64(lit(0))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    for dtype, ids in (
        ("string", ["MOL0", "mol0", "MOL0 ", "7", "07", ""]),
        ("double", [1.2, 1.7]),
    ):
        rows = [(source_id, "C", [1]) for source_id in [*ids, *ids, None]]
        input_df = create_report_df(
            session, rows, f"id {dtype}, smiles string, bits array<int>"
        )
        merged = merge_molecules_by_id(input_df).collect()
        assert {row.source_id: row.source_rows for row in merged} == dict.fromkeys(
            map(str, ids), 2
        )
        assert len({row.id for row in merged}) == len(ids)


def test_partition_column_is_inferred_from_directory_name(spark, odd_table, tmp_path):
    (tmp_path / "sa_label=1").mkdir()
    write(odd_table.drop_columns("sa_label"), tmp_path / "sa_label=1")
    assert to_sorted_rows(read_sparse(spark, str(tmp_path)).select("sa_label")) == [
        (1,)
    ] * len(odd_table)


def test_ingestion_handles_source_ids_quarantine_and_changed_input(
    spark, odd_table, tmp_path, output_dir
):
    store = Store.open(spark, output_dir)
    ids = pa.array([7, 7, None, 1, 2, 3, 4, 5, 6, 6], pa.int32())
    pipeline = IngestionPipeline(
        store, write(odd_table.append_column("ID", ids), tmp_path)
    )
    assert to_sorted_rows(pipeline.working_set()["id", "source_rows"]) == [
        (5, 1),
        (6, 2),
        (7, 2),
    ]
    assert to_sorted_rows(pipeline.quarantine()["id", "null_positions"]) == [
        (3, [2047]),
        (4, [0]),
    ]
    rows_per_partition = Counter()
    for file in get_file_mtimes(output_dir, "**/sparse_rows/**/part-*"):
        rows_per_partition[file.parent.name] += pq.read_metadata(file).num_rows
    assert rows_per_partition == {"quarantined=false": 8, "quarantined=true": 2}

    new_pipeline = IngestionPipeline(store, write(odd_table[:1], tmp_path))
    assert to_sorted_rows(new_pipeline.working_set().select("id")) == [
        (brute_force.structure_id(""),)
    ]


def test_rejects_invalid_input(spark, odd_table, tmp_path):
    for job in (preparation.input_schema_check, preparation.prepare_working_set):
        with pytest.raises(InputError, match="does not exist"):
            job(spark, str(tmp_path))
    with pytest.raises(InputError, match="has no rows"):
        read_sparse(spark, write(odd_table[:0], tmp_path))
    with pytest.raises(InputError, match=r"2049 .*: sa_label, bit_0,.* bit_8, \.\.\.$"):
        read_sparse(spark, write(odd_table.select(["smiles", "sa_score"]), tmp_path))
