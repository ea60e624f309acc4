"""Tests that each job with a reference query in a ``_sql`` module matches the DuckDB result."""

import importlib
import importlib.util

import pytest

from tests.helpers import assert_same_rows, run_sql
from twinprint import catalog

# Reports that return a fixed set of rows even when the input is empty.
FIXED_SHAPE_JOBS = (
    "bit_column_audit",
    "input_attrition",
    "popcount_pruning_effect",
    "threshold_curve",
    "banding_tradeoff",
    "signature_estimate_error",
    "true_duplicate_counts",
    "label_agreement",
)


def iter_jobs_with_sql():
    for name, job in catalog.jobs().items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name):
            statement = getattr(
                importlib.import_module(module_name), name.upper(), None
            )
            if statement:
                yield name, (job, statement)


JOBS_WITH_SQL = dict(iter_jobs_with_sql())


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    job, statement = JOBS_WITH_SQL[name]
    result = job(spark, data_dir).toArrow()
    expected = run_sql(statement, data_dir)
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", FIXED_SHAPE_JOBS)
def test_report_on_empty_tables(spark, empty_dir, name):
    job, statement = JOBS_WITH_SQL[name]
    assert_same_rows(job(spark, empty_dir), run_sql(statement, empty_dir))
