"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import get_file_mtimes
from twinprint import cli

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def base(data_dir, tmp_path) -> str:
    (tmp_path / "molecules.parquet").symlink_to(f"{data_dir}/molecules.parquet")
    return str(tmp_path)


def test_skip_fit_requires_fitted_models(base, capsys):
    Path(base, "models/minhash_n16/data/_temporary").mkdir(parents=True)
    assert cli.main(["run", "--base", base, "--skip-fit"]) == 2
    assert "16, 32, 64" in capsys.readouterr().err

    small_grid = ["--tables", "16", "--thresholds", "0.7"]
    assert cli.main(["run", "--base", base, "--only-grid", *small_grid]) == 0
    assert "evaluation metrics" not in capsys.readouterr().out
    assert get_file_mtimes(base, "models/minhash_n16/repair_0001/data/part-*")
    assert (
        cli.main(
            ["run", "--input", f"{base}/molecules.parquet", "--skip-fit", *small_grid]
        )
        == 0
    )
    assert "evaluation metrics" in capsys.readouterr().out
    assert get_file_mtimes(
        base, "output/input-*/percent_015/metrics/deduplication/*/*.csv"
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run"], "--input or --base"),
        (["run", "--base", "no/such/folder"], "does not exist"),
        (["run", "--base", "any", "--sample-limit", "50001"], "sample limit"),
        (["run", "--base", "any", "--thresholds", "80"], "threshold"),
        (["job", "nearest_replica", "any", "--set", "radius=1"], "parameters: tau"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message, capsys):
    assert cli.main(arguments) == 1
    assert message in capsys.readouterr().err


def test_job_accepts_parameters_and_writes_result(data_dir, output_dir):
    arguments = ["--set", "fraction=0.4", "--result", output_dir]
    assert cli.main(["job", "hash_fraction_sample", data_dir, *arguments]) == 0
    assert max(pq.read_table(output_dir)["bucket"].to_pylist()) == 39


def test_lists_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert (
        "replica_clusters                Give every molecule" in capsys.readouterr().out
    )
