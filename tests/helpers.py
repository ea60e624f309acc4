"""Helpers for building test inputs and comparing results."""

import math
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.brute_force import Molecules
from twinprint.operators.collection import Collection, Profile
from twinprint.sources.tables import create_report_df


def to_sorted_rows(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as sorted tuples, replacing NaN with a string so that it compares equal."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    rows = (tuple("NaN" if _is_nan(value) else value for value in row) for row in table)
    return sorted(rows, key=lambda row: list(map(_sort_key, row)))


def _is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _sort_key(value) -> tuple:
    return (0, round(value, 7)) if isinstance(value, int | float) else (1, repr(value))


def assert_same_rows(actual, expected) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx)
    assert len(actual) == len(expected)


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def make_collection(
    spark: SparkSession, sets: Mapping[int, Iterable[int]]
) -> Collection:
    rows = [(mol_id, sorted(bits)) for mol_id, bits in sets.items()]
    return Collection(create_report_df(spark, rows, "id bigint, bits array<int>"))


def make_analogue_families(
    seed: int, families: int, size: int, edits: int
) -> Molecules:
    """Generate families of sets within ``edits`` bit flips of a core. Adjacent cores overlap."""
    rng, sets = random.Random(seed), []
    for family in range(families):
        core = set(range(4 * family, 4 * family + 40))
        sets += [
            core ^ set(rng.sample(range(300), rng.randint(0, edits)))
            for _ in range(size)
        ]
    ids = rng.sample(range(-5000, 5000), len(sets))
    return Molecules(
        {m: tuple(sorted(bits)) for m, bits in zip(ids, sets, strict=True)}
    )


def make_profile(popcount: int, num_sets: int) -> Profile:
    """Build a synthetic library profile in which a few bits are common and most are rare."""
    by_popcount = np.zeros(2049, np.int64)
    by_popcount[popcount] = num_sets
    return Profile(
        by_popcount, (0.9 * num_sets / np.arange(1, 2049) ** 0.55).astype(np.int64)
    )


def get_file_mtimes(
    directory: str | Path, pattern: str = "**/part-*"
) -> dict[Path, int]:
    """Return each matching file's modification time, to detect rewrites by a later run."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).glob(pattern)}
