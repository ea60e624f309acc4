"""Runtime and shuffle metrics collected from the active session, without the Spark UI."""

import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

JOB_GROUP = "spark.jobGroup.id"
RETENTION_SETTINGS = ("spark.ui.retainedJobs", "spark.ui.retainedStages")
COST_COLUMNS = (
    "runtime_sec double, shuffle_read_bytes bigint, shuffle_write_bytes bigint"
)

Result = TypeVar("Result")


class Cost(NamedTuple):
    runtime_sec: float = 0.0
    shuffle_read_bytes: int = 0
    shuffle_write_bytes: int = 0


@contextmanager
def job_group(spark: SparkSession, name: str) -> Iterator[None]:
    """Set the job group that labels this block's jobs in the event log.

    An existing job group takes precedence, since the caller may use it for cancellation.
    """
    sc = spark.sparkContext
    previous_group = sc.getLocalProperty(JOB_GROUP)
    sc.setLocalProperty(JOB_GROUP, previous_group or name)
    try:
        yield
    finally:
        sc.setLocalProperty(JOB_GROUP, previous_group)


def measure_cost(
    spark: SparkSession, group: str, action: Callable[[], Result]
) -> tuple[Result, Cost]:
    """Run ``action`` in a job group and return its result and the metrics for its jobs only."""
    tag = f"cost-{uuid.uuid4().hex}"
    spark.sparkContext.addJobTag(tag)
    start_time = time.perf_counter()
    try:
        with job_group(spark, group):
            result = action()
    finally:
        spark.sparkContext.removeJobTag(tag)
    return result, Cost(
        round(time.perf_counter() - start_time, 3), *_get_shuffle_bytes(spark, tag)
    )


def _get_shuffle_bytes(spark: SparkSession, tag: str) -> tuple[int, int]:
    """Return shuffle read and write bytes for the tagged jobs, or zeros if unavailable."""
    jvm_sc = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    try:
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = filter(
            None, map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
        )
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        # Long-running sessions evict skipped stages early. Ignore them, as they shuffled no data.
        retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
        stages = list(map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids))
        retention_limit = min(
            jvm_sc.conf().getInt(setting, 1000) for setting in RETENTION_SETTINGS
        )
    except Py4JError as error:
        log.warning("Shuffle volume is unavailable and reported as 0: %s", error)
        return 0, 0
    if stage_ids and max(stage_ids) - min(stage_ids) >= 0.9 * retention_limit - 1:
        log.warning(
            "Shuffle volume may be too low; raise %s and %s", *RETENTION_SETTINGS
        )
    return sum(s.shuffleReadBytes() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )
