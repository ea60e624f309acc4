"""Streaming results are independent of batching, ordering, duplicate delivery and restarts."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_same_rows, to_sorted_rows, run_sql
from twinprint.sources.store import Store
from twinprint.sources.tables import create_report_df
from twinprint.streaming import jobs, jobs_sql
from twinprint.streaming.sinks import AppendTable, DayTable, UpsertTable

STREAMING_JOBS = [name for name in vars(jobs) if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_recovers_from_crash_with_out_of_order_and_duplicate_messages(
    spark, data_dir, tmp_path, output_dir, monkeypatch, name
):
    job = getattr(jobs, name)
    source_dir = tmp_path / "submissions.parquet"
    source_dir.mkdir()
    (tmp_path / "fingerprints.parquet").symlink_to(f"{data_dir}/fingerprints.parquet")
    messages = pq.read_table(f"{data_dir}/submissions.parquet")
    shuffled = messages.take(
        random.Random(1).sample(range(len(messages)), len(messages))
    )
    midpoint = len(messages) // 2
    original_write = AppendTable.write

    def write_and_crash(*args):
        original_write(*args)
        raise RuntimeError("stopped before the batch was committed")

    pq.write_table(shuffled[: midpoint + 10], source_dir / "first.parquet")
    job(spark, str(tmp_path), output_dir)
    pq.write_table(shuffled[midpoint - 10 :], source_dir / "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(AppendTable, "write", write_and_crash)
        job(spark, str(tmp_path), output_dir)

    expected = run_sql(getattr(jobs_sql, name.upper()), data_dir)
    assert_same_rows(job(spark, str(tmp_path), output_dir), expected)


def test_upsert_table_handles_snapshots_and_batch_replay(spark):
    schema = "name string, value int"
    table = UpsertTable(Store.open(spark), schema, ["name"], snapshot_every=2)
    assert table.read().isEmpty()
    batches = [
        (0, {"a": 9, "b": 1}),
        (1, {"a": 2}),
        (2, {"x": 0}),
        (2, {"c": 3}),
        (3, {"c": 1}),
    ]
    for batch_id, rows in batches:
        table.write(create_report_df(spark, rows.items(), schema), batch_id)
    assert to_sorted_rows(table.read()) == [("a", 2), ("b", 1), ("c", 1)]
    assert to_sorted_rows(table.read(before=1)) == [("a", 9), ("b", 1)]


def test_append_table_compacts_batches_into_segments(spark):
    table = AppendTable(Store.open(spark), "id long", per_segment=3)
    for batch_id in [*range(9), 8, *range(9, 13)]:
        table.write(create_report_df(spark, [[batch_id]], "id long"), batch_id)
    assert to_sorted_rows(table.read()) == list(zip(range(13)))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert to_sorted_rows(table.read(before=10, since=2)) == list(zip(range(2, 10)))


def test_day_table_reads_only_requested_partitions(spark):
    schema = "id long, day date"
    days = [date(1969, 12, 20) + timedelta(n) for n in range(20)]
    table = DayTable(Store.open(spark), schema, "id")
    for batch_id in (0, 1, 1, 2):
        table.write(
            create_report_df(spark, enumerate(days, 100 * batch_id), schema), batch_id
        )
    result_df = table.read(
        create_report_df(spark, zip([days[5], date(2024, 1, 1)]), "day date"), before=2
    )
    assert to_sorted_rows(result_df) == [(5, days[5]), (105, days[5])]
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {"day_no=-7"}
