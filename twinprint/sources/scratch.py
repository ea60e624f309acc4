"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet there. A materialized table survives executor loss,
supports column pruning, and gives Spark accurate size statistics for choosing between a
broadcast join and a shuffle join.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length
from pyspark.sql.types import StructType

from twinprint.errors import InputError
from twinprint.sources.files import SUCCESS_MARKER, find, resolve_hadoop_path

# Maximum number of rows to broadcast, assuming fixed-width rows of about 50 bytes.
BROADCAST_ROWS = 500_000

# String columns are variable-width, so their total size in bytes is capped as well.
BROADCAST_TEXT_BYTES = 32 << 20

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="twinprint-", ignore_cleanup_errors=True)


def configured_folder(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory, or None if it is not set."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = configured_folder(spark)
    if spark.sparkContext.master.startswith("local"):
        return (checkpoint_dir or _local_folder().name).rstrip("/")
    if not (checkpoint_dir and _is_shared_with_executors(spark, checkpoint_dir)):
        raise InputError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir.rstrip("/")


@cache
def _is_shared_with_executors(spark: SparkSession, folder: str) -> bool:
    """Check with a test write whether a ``file:`` directory is a shared mount or node-local."""
    probe_path = f"{folder}/trial-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, probe_path)
    if fs.getUri().getScheme() != "file":
        return True
    num_partitions = spark.sparkContext.defaultParallelism
    try:
        spark.range(num_partitions, numPartitions=num_partitions).write.parquet(
            probe_path
        )
        return len(find(spark, f"{probe_path}/part-*")) == num_partitions
    finally:
        fs.delete(hadoop_path, True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the current scratch scope or the shared directory."""
    return f"{_current_scope.get() or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.option(SUCCESS_MARKER, False).parquet(path)
    return spark.read.schema(read_as or df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count a narrow DataFrame, adding a broadcast hint if it is small enough."""
    materialized_df = materialize(df)
    count = materialized_df.count()
    can_broadcast = (
        count <= BROADCAST_ROWS and _text_bytes(materialized_df) <= BROADCAST_TEXT_BYTES
    )
    return (broadcast(materialized_df) if can_broadcast else materialized_df), count


def _text_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of string columns and nested columns containing strings."""
    string_cols = [
        df[name].cast("string") for name, dtype in df.dtypes if "string" in dtype
    ]
    if not string_cols:
        return 0
    return df.agg(F.sum(octet_length(concat_ws("", *string_cols)))).first()[0] or 0


def lookup_table(df: DataFrame) -> DataFrame | None:
    """Return the DataFrame from ``materialize_with_count``, or None if it is empty."""
    materialized_df, count = materialize_with_count(df)
    return materialized_df if count else None


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for a ``with`` block and delete it on exit.

    DataFrames built inside the block must not be used after it exits.
    """
    scope_dir = scratch_path(spark, "scope")
    fs, hadoop_path = resolve_hadoop_path(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs.delete(hadoop_path, True)
