"""Parse and aggregate Spark event logs of earlier runs from ``(run_id, line_no, line)`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    min_by,
    struct,
)

from twinprint.functions.counting import total
from twinprint.sources.scratch import materialize

JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
TASK_END = "SparkListenerTaskEnd"

# The subset of Spark's event schema used by the reports. Numbers are read as strings so that one
# malformed value does not invalidate the whole record.
EVENT_SCHEMA = """struct<
    Event: string, `Job ID`: string, `Submission Time`: string, `Completion Time`: string,
    `Stage IDs`: array<string>, Properties: struct<`spark.jobGroup.id`: string>,
    `Stage ID`: string, `Stage Attempt ID`: string,
    `Task Info`: struct<`Launch Time`: string, `Finish Time`: string>,
    `Task Metrics`: struct<
        `Shuffle Read Metrics`: struct<`Remote Bytes Read`: string, `Local Bytes Read`: string>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: string>>>
"""
NUMERIC_FIELDS = {
    "job_id": "`Job ID`",
    "submitted": "`Submission Time`",
    "completed": "`Completion Time`",
    "stage_id": "`Stage ID`",
    "attempt": "`Stage Attempt ID`",
    "launched": "`Task Info`.`Launch Time`",
    "finished": "`Task Info`.`Finish Time`",
    "remote_bytes": "`Task Metrics`.`Shuffle Read Metrics`.`Remote Bytes Read`",
    "local_bytes": "`Task Metrics`.`Shuffle Read Metrics`.`Local Bytes Read`",
    "bytes_written": "`Task Metrics`.`Shuffle Write Metrics`.`Shuffle Bytes Written`",
}
STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
}

TASK_METRICS = ("tasks", "shuffle_read_bytes", "shuffle_write_bytes")


def parse_events(lines_df: DataFrame) -> DataFrame:
    """Flatten and deduplicate job start, job end and task end events, dropping malformed lines."""
    # Wrap each line in an array; otherwise the parser ignores trailing content after an object.
    wrapped = concat(lit('{"events":['), "line", lit("]}"))
    parsed = from_json(
        wrapped, f"events array<{EVENT_SCHEMA}>, unreadable string", STRICT_JSON_OPTIONS
    )
    events_df = (
        lines_df.select("run_id", "line_no", inline(array(parsed)))
        .where("unreadable IS NULL AND size(events) = 1")
        .select("run_id", "line_no", inline("events"))
        .where(col("Event").isin(JOB_START, JOB_END, TASK_END))
        .selectExpr(
            "run_id",
            "line_no",
            "Event AS event",
            "Properties.`spark.jobGroup.id` AS job_group",
            "try_cast(`Stage IDs` AS array<bigint>) AS stage_ids",
            *(
                f"try_cast({field} AS bigint) AS {name}"
                for name, field in NUMERIC_FIELDS.items()
            ),
        )
    )
    return materialize(
        events_df.fillna(0, ["attempt", "remote_bytes", "local_bytes"]).distinct()
    )


def stage_costs(events_df: DataFrame) -> DataFrame:
    """Aggregate task metrics for each stage's latest attempt and attribute them to a job.

    Later jobs list a stage again to reuse its output, so it is attributed to the first job that
    lists it. That job is identified by its start event's ``line_no`` and its ``job_group``.
    """
    stage_keys = ["run_id", "stage_id"]
    bytes_read = expr("remote_bytes + local_bytes")
    task_ms = expr("finished - launched")
    attempts_df = (
        events_df.where(col("event") == TASK_END)
        .groupBy(*stage_keys, "attempt")
        .agg(
            count("*").alias("tasks"),
            total(bytes_read).alias("shuffle_read_bytes"),
            total("bytes_written").alias("shuffle_write_bytes"),
            avg(task_ms).alias("mean_task_ms"),
            F.max(task_ms).alias("max_task_ms"),
            F.max(bytes_read).alias("max_task_read_bytes"),
        )
    )
    latest_df = attempts_df.groupBy(stage_keys).agg(
        F.max(struct(attempts_df.drop(*stage_keys).columns)).alias("last")
    )
    stage_jobs_df = (
        events_df.where(col("event") == JOB_START)
        .withColumn("stage_id", explode("stage_ids"))
        .groupBy(stage_keys)
        .agg(
            F.min("line_no").alias("line_no"),
            min_by("job_group", "line_no").alias("job_group"),
        )
    )
    return latest_df.join(stage_jobs_df, stage_keys).select(
        *stage_keys, "line_no", "job_group", "last.*"
    )


def job_costs(events_df: DataFrame) -> DataFrame:
    """Return the run ID, job group, ``runtime_ms``, task count and shuffle bytes per job start."""
    starts_df = events_df.where(col("event") == JOB_START).drop("completed")
    job_keys = ["run_id", "job_id"]
    start_keys = ["run_id", "line_no"]
    first_end_time = min_by("completed", "line_no").alias("completed")
    ends_df = (
        events_df.where(col("event") == JOB_END).groupBy(job_keys).agg(first_end_time)
    )
    metrics_df = (
        stage_costs(events_df)
        .groupBy(start_keys)
        .sum(*TASK_METRICS)
        .toDF(*start_keys, *TASK_METRICS)
    )
    return (
        starts_df.join(metrics_df, start_keys, "left")
        .join(ends_df, job_keys, "left")
        .selectExpr(
            "run_id", "job_group", "completed - submitted AS runtime_ms", *TASK_METRICS
        )
        .fillna(0)
    )
