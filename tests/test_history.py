"""Tests for run history reports built from Spark event logs and metric files."""

import json

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import to_sorted_rows
from twinprint.plans import history
from twinprint.sources.event_logs import job_costs, parse_events
from twinprint.sources.store import Store
from twinprint.sources.text_files import read_lines


def test_read_lines_preserves_all_lines_across_input_splits(spark, tmp_path):
    # Synthetic log: one job with 500 identical task events.
    job_start = {"Event": "SparkListenerJobStart", "Job ID": 0, "Stage IDs": [0]}
    task_end = {"Event": "SparkListenerTaskEnd", "Stage ID": 0}
    (tmp_path / "events").write_text(
        "\n".join(map(json.dumps, [job_start, *[task_end] * 500]))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    lines_df = read_lines(session, str(tmp_path))
    assert json.loads(lines_df.where("line_no = 1").first().line) == job_start
    assert to_sorted_rows(job_costs(parse_events(lines_df)).select("tasks")) == [(500,)]


def test_invalid_metric_lines_warn_without_failing(spark, data_dir, caplog):
    assert not history.read_metric_files(spark, data_dir).where("is_valid").isEmpty()
    assert "cannot be used" in caplog.text


def write_run_history(path, runs: dict[int, list[str]], **constant_columns) -> str:
    """Write each run's lines to Parquet, duplicating every row, and return the data directory."""
    rows = [
        {"run_id": run_id, "line_no": line_no, "line": line, **constant_columns}
        for run_id, lines in runs.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    pq.write_table(pa.Table.from_pylist(2 * rows), path)
    return str(path.parent)


def test_metric_reports_match_hand_computed_values(spark, tmp_path):
    # Synthetic files: the second swaps two columns, and the third is missing a header column.
    metric_columns = "num_pairs,runtime_sec,shuffle_read_bytes,shuffle_write_bytes"
    files = {
        1: [
            f"nht,tau,{metric_columns}",
            "16,0.8,5,1.5,10,20",
            "16,0.9,2,3,,",
            "16,0.95,n/a,1,0,0",
        ],
        2: [f"tau,nht,{metric_columns}", "0.80,16,7,2.5,30,40", "0.9,16, 3,1,0,0"],
        3: [f"nht,{metric_columns}", "16,0.8,9,1,0,0"],
    }
    input_dir = write_run_history(
        tmp_path / "metric_lines.parquet", files, folder="out"
    )
    invalid_fields = ("out", False, *[None] * 6)
    assert to_sorted_rows(history.read_metric_files(spark, input_dir)) == [
        (1, 2, "out", True, 16, 0.8, 5, 1.5, 10, 20),
        (1, 3, "out", True, 16, 0.9, 2, 3.0, 0, 0),
        (1, 4, *invalid_fields),
        (2, 2, "out", True, 16, 0.8, 7, 2.5, 30, 40),
        (2, 3, *invalid_fields),
        (3, 2, *invalid_fields),
    ]
    assert to_sorted_rows(history.merge_grid_metrics(spark, input_dir)) == [
        ("out", 16, 0.8, 2, 7, 2.5, 30, 40, 2),
        ("out", 16, 0.9, 1, 2, 3.0, 0, 0, 1),
    ]


def test_event_log_reports_match_hand_computed_values(spark, tmp_path):
    def make_job_start(
        job_id: int, group: str, stage_ids: list[int], timestamp: int
    ) -> dict:
        details = {"Stage IDs": stage_ids, "Properties": {"spark.jobGroup.id": group}}
        return {
            "Event": "SparkListenerJobStart",
            "Job ID": job_id,
            "Submission Time": timestamp,
            **details,
        }

    def make_task_end(
        stage_id: int, attempt: int, duration: int, read_bytes: int, write_bytes: int
    ) -> dict:
        return {
            "Event": "SparkListenerTaskEnd",
            "Stage ID": stage_id,
            "Stage Attempt ID": attempt,
            "Task Info": {"Launch Time": 100, "Finish Time": 100 + duration},
            "Task Metrics": {
                "Shuffle Read Metrics": {
                    "Remote Bytes Read": read_bytes - 1,
                    "Local Bytes Read": 1,
                },
                "Shuffle Write Metrics": {"Shuffle Bytes Written": write_bytes},
            },
        }

    # Synthetic log: stage 0 is retried, then listed again by a second job that never completes.
    events = [
        make_job_start(0, "lsh_nht_16_base_join", [0], 1000),
        make_task_end(0, 0, 999, 999, 999),
        make_task_end(0, 1, 10, 25, 5),
        make_task_end(0, 1, 30, 75, 6),
        {"Event": "SparkListenerJobEnd", "Job ID": 0, "Completion Time": 1250},
        make_job_start(1, "lsh_nht_16_tau_0.9", [0, 1], 2000),
        make_task_end(1, 0, 8, 11, 0),
    ]
    lines = [*map(json.dumps, events), json.dumps(events[-1])[:-1]]
    input_dir = write_run_history(tmp_path / "run_events.parquet", {4: lines})
    assert to_sorted_rows(history.shuffle_bytes_by_group(spark, input_dir)) == [
        (4, "lsh_nht_16_base_join", 1, 2, 100, 11),
        (4, "lsh_nht_16_tau_0.9", 1, 1, 11, 0),
    ]
    assert to_sorted_rows(history.grid_cost_by_tables(spark, input_dir)) == [
        (16, "filter", 1, 1, 0, 1, 11, 0),
        (16, "join", 1, 1, 250, 2, 100, 11),
    ]
    assert to_sorted_rows(history.stage_skew_report(spark, input_dir)) == [
        (4, 0, "lsh_nht_16_base_join", 2, 30, 1.5, 0.75),
        (4, 1, "lsh_nht_16_tau_0.9", 1, 8, 1.0, 1.0),
    ]
