import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force, odd_rows
from twinprint.operators import buckets
from twinprint.session import build_session
from twinprint.sources import scratch
from twinprint.sources.scratch import configured_folder, scratch_scope


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="check the jobs on this data folder instead of the built one"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow one retry per task so that tests can inject a failure in the first attempt.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not configured_folder(session):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, samples, tmp_path_factory) -> str:
    """Return ``--tables`` if set, else a directory of the smallest samples plus edge-case rows."""
    override = request.config.getoption("--tables")
    return override or odd_rows.write_tables(
        samples / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def empty_dir(samples, tmp_path_factory) -> str:
    """Return a data directory in which every table except ``hash_models`` is empty."""
    directory = tmp_path_factory.mktemp("empty")
    for name in odd_rows.TABLES:
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            table if name == "hash_models" else table[:0], directory / f"{name}.parquet"
        )
    return str(directory)


@pytest.fixture(scope="session")
def library(data_dir) -> brute_force.Molecules:
    return brute_force.library(data_dir)


@pytest.fixture(scope="session")
def incoming(data_dir) -> brute_force.Molecules:
    return brute_force.working_set(data_dir)


@pytest.fixture
def small_blocks(monkeypatch):
    """Adjust the limits so that a few hundred sets exercise the code paths used for millions."""
    monkeypatch.setattr(buckets, "SETS_PER_BLOCK", 20)
    monkeypatch.setattr(buckets, "CENSUS_SHARE", 0.5)
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 10)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
