"""Read metric files and event logs, one file per run, into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from twinprint.sources.files import require_path

# A run id is the file's modification time in milliseconds, followed by this many path hash bits.
PATH_BITS = 21


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files matching ``path`` as ``(run_id, line_no, folder, line)``.

    Newer files have higher run ids. ``folder`` is the file's directory without a trailing version.
    Line numbers increase from 1, with gaps where a large file is split across tasks.
    """
    lines = spark.read.text(require_path(spark, path)).selectExpr(
        f"shiftleft(unix_millis(_metadata.file_modification_time), {PATH_BITS})"
        f" + pmod(xxhash64(_metadata.file_path), {2**PATH_BITS}) AS run_id",
        "regexp_replace(_metadata.file_path, '(/v[0-9]+)?/[^/]*$', '') AS folder",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    row_in_split = row_number().over(
        Window.partitionBy("run_id", "split").orderBy("place")
    )
    return lines.select(
        "run_id", (col("split") + row_in_split).alias("line_no"), "folder", "line"
    )
