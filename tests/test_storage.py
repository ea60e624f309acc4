"""Tests for versioned tables and the scratch directory."""

from pathlib import Path

import pytest

from tests.helpers import to_sorted_rows
from twinprint.errors import InputError
from twinprint.sources import files, scratch
from twinprint.sources.store import Store


def test_failed_write_leaves_previous_version_readable(spark, output_dir):
    table = Store.open(spark, output_dir).table("numbers")
    with pytest.raises(InputError, match="No finished table"):
        table.read()
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="midway"):
        table.publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('midway')) AS id")
        )
    assert table.read().count() == 3
    table.publish(spark.range(5))
    assert table.obtain(lambda: spark.range(7)).count() == 5


def test_empty_report_preserves_header_and_schema(spark, output_dir):
    report_df = Store.open(spark, output_dir).write_report(
        "report", [], "nht bigint, tau double"
    )
    assert (report_df.dtypes, to_sorted_rows(report_df)) == (
        [("nht", "bigint"), ("tau", "double")],
        [],
    )
    assert [file.read_text() for file in Path(output_dir).glob("**/*.csv")] == [
        "nht,tau\n"
    ]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(spark.range(2)).inputFiles()[0]
        assert scratch.shared_folder(spark).removeprefix("file:") in scoped_file
    assert not files.exists(spark, scoped_file)
    assert outer_df.count() == 2


@pytest.mark.parametrize(
    ("column", "broadcast"),
    [
        ("id", True),
        ("string(id)", True),
        ("repeat('x', 99)", False),
        ("array(space(99))", False),
    ],
)
def test_small_table_with_long_strings_is_not_broadcast(
    spark, monkeypatch, column, broadcast
):
    broadcast_calls = []
    monkeypatch.setattr(scratch, "BROADCAST_TEXT_BYTES", 200)
    monkeypatch.setattr(scratch.F, "broadcast", broadcast_calls.append)
    assert (
        scratch.materialize_with_count(spark.range(3).selectExpr(f"{column} AS key"))[1]
        == 3
    )
    assert bool(broadcast_calls) == broadcast


def test_cluster_requires_configured_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "configured_folder", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.shared_folder(spark)


def test_cluster_accepts_local_path_only_if_shared_by_executors(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(
        scratch, "configured_folder", lambda _: f"file:{tmp_path}/mounted"
    )
    assert scratch.shared_folder(spark).endswith("mounted")
    monkeypatch.setattr(
        scratch, "configured_folder", lambda _: f"file:{tmp_path}/own_disk"
    )
    monkeypatch.setattr(scratch, "find", lambda *_: [])
    with pytest.raises(InputError, match="every executor can reach"):
        scratch.shared_folder(spark)
