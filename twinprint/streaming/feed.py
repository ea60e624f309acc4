"""Read the submission feed as a stream.

No watermark is set because arbitrarily late messages must still be processed. All previously
seen ids therefore remain in the state store, partitioned by id.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from twinprint.functions.bitsets import has_bits, to_bit_set
from twinprint.sources import files
from twinprint.sources.scratch import scratch_path, scratch_scope
from twinprint.sources.store import Store
from twinprint.sources.tables import table_path

FEED_SCHEMA = (
    "submission_id bigint, id bigint, submitted_at timestamp, received_at timestamp, "
    "lab string, withdrawn boolean, smiles string, bits array<int>"
)

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30

MICROS_PER_DAY = 86_400_000_000


def read_submission_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``submissions`` table as a stream, which may contain duplicate messages."""
    path = files.require_path(spark, table_path(data_dir, "submissions"))
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        path = "{}/{{{}}}".format(*posixpath.split(path))
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(path)


def deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    return submissions.dropDuplicates(["submission_id"])


def filter_molecule_submissions(submissions: DataFrame) -> DataFrame:
    """Drop withdrawals and empty fingerprints, and normalize ``bits``."""
    valid_df = submissions.where(~col("withdrawn").eqNullSafe(True) & has_bits("bits"))
    normalized_df = valid_df.withColumn("bits", to_bit_set("bits"))
    return normalized_df.select("submission_id", "id", "submitted_at", "lab", "bits")


def read_molecule_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a deduplicated stream of the submissions that contain a molecule."""
    return deduplicate_submissions(
        filter_molecule_submissions(read_submission_stream(spark, data_dir))
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp_col})"
    midnight_micros = f"{micros} - pmod({micros}, {MICROS_PER_DAY})"
    return expr(f"date_from_unix_date(int(({midnight_micros}) DIV {MICROS_PER_DAY}))")


def run_batches(
    stream: DataFrame,
    store: Store,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch and its id to ``batch_handler``, resuming from the store's checkpoint.

    Returns once all available data is processed, or keeps polling if given an ``interval`` such
    as "1 minute". After a restart, an interrupted batch is replayed with the same id, so
    ``batch_handler`` must write idempotently by batch id.
    """
    spark = store.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Writing runs the stateful operators exactly once. Reading back in the outer session
            # restores adaptive query execution, which Spark disables in the streaming session.
            path = scratch_path(spark, "batch")
            batch_df.write.parquet(path)
            batch_handler(spark.read.schema(batch_df.schema).parquet(path), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = writer.start(checkpointLocation=store.folder("progress").path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
