"""Jobs that analyze metric files and Spark event logs from previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, regexp_extract, when

from twinprint.functions.counting import safe_divide
from twinprint.settings import TABLE_COUNTS
from twinprint.sources.event_logs import (
    TASK_METRICS,
    job_costs,
    parse_events,
    stage_costs,
)
from twinprint.sources.metric_files import (
    latest_metrics,
    parse_metric_lines,
    warn_of_invalid_lines,
)
from twinprint.sources.scratch import materialize
from twinprint.sources.store import Store
from twinprint.sources.tables import read_table

# Matches grid job groups: the base join for a hash table count, or a threshold filter on its pairs.
GRID_GROUP = rf"\Alsh_nht_({'|'.join(map(str, TABLE_COUNTS))})_(base_join\z|tau_)"


def read_metric_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the lines of earlier metric files, marking those that cannot be used."""
    parsed = materialize(
        parse_metric_lines(read_table(spark, data_dir, "metric_lines"))
    )
    warn_of_invalid_lines(parsed)
    return parsed


def merge_grid_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest metric row for each output folder and grid setting as CSV."""
    merged = latest_metrics(
        parse_metric_lines(read_table(spark, data_dir, "metric_lines"))
    )
    table = Store.open(spark, output_dir).csv("metrics/merged", merged.schema.toDDL())
    return table.publish(merged)


def shuffle_bytes_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate job counts, task counts and shuffle bytes by run and job group."""
    jobs = job_costs(parse_events(read_table(spark, data_dir, "run_events")))
    return (
        jobs.dropna(subset=["job_group"])
        .groupBy("run_id", "job_group")
        .agg(
            count("*").alias("jobs"),
            *(F.sum(name).alias(name) for name in TASK_METRICS),
        )
    )


def grid_cost_by_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate join and filter costs by hash table count across all logged runs."""
    jobs = job_costs(parse_events(read_table(spark, data_dir, "run_events")))
    nht = regexp_extract("job_group", GRID_GROUP, 1).cast("long")
    phase = when(col("job_group").contains("_tau_"), "filter").otherwise("join")
    return (
        jobs.where(col("job_group").rlike(GRID_GROUP))
        .groupBy(nht.alias("nht"), phase.alias("phase"))
        .agg(
            count_distinct("run_id").alias("runs"),
            count("*").alias("jobs"),
            *(F.sum(name).alias(name) for name in ("runtime_ms", *TASK_METRICS)),
        )
    )


def stage_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report task duration skew and shuffle read skew for each logged stage.

    ``time_skew`` is the ratio of max to mean task time. ``read_share`` is the largest share of the
    stage's shuffle input read by one task. If both are high, suspect a hot key, not a slow node.
    """
    stages = stage_costs(parse_events(read_table(spark, data_dir, "run_events")))
    return stages.select(
        "run_id",
        "stage_id",
        "job_group",
        "tasks",
        "max_task_ms",
        safe_divide("max_task_ms", "mean_task_ms").alias("time_skew"),
        safe_divide("max_task_read_bytes", "shuffle_read_bytes").alias("read_share"),
    )
