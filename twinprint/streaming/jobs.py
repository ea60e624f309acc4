"""Streaming jobs on the submission feed.

Each job processes the data added since its last run with the same ``output_dir`` and returns its
output table. If ``interval`` is set, it runs continuously instead. Results are independent of
batch boundaries, message order and duplicate delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, expr, lit, when

from twinprint.functions.bitsets import to_comma_separated, has_bits, to_bit_set
from twinprint.operators.collection import Collection
from twinprint.operators.neighbors import screen
from twinprint.operators.search import repeated_matcher
from twinprint.operators.skew import salted_join
from twinprint.plans.inputs import load_cached_library
from twinprint.settings import REPLICA_THRESHOLD
from twinprint.sources.scratch import materialize
from twinprint.sources.store import Store
from twinprint.streaming.feed import (
    deduplicate_submissions,
    read_molecule_submissions,
    read_submission_stream,
    run_batches,
    utc_day,
    filter_molecule_submissions,
)
from twinprint.streaming.recent import (
    HISTORY_SCHEMA,
    RECENT_PAIRS_SCHEMA,
    new_recent_pairs,
)
from twinprint.streaming.sinks import AppendTable, DayTable, UpsertTable

INGESTED = (
    "submission_id bigint, id bigint, status string, bits array<int>, "
    "submitted_at timestamp, received_at timestamp, lab string, smiles string"
)
REGISTRY = (
    "bits array<int>, submissions bigint, first_submission_id bigint, distinct_ids bigint, "
    "first_seen timestamp, last_seen timestamp"
)
SCREENED = "submission_id bigint, matches bigint, best_id bigint, similarity double"
DAILY_COUNTS = "submitted_day date, lab string, submissions bigint, replicas bigint"

# Salt buckets for pre-deduplicating hot keys, such as a frequently resubmitted control compound.
SALTS = 1_000


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Store deduplicated messages with normalized fingerprints and quarantine invalid ones."""
    store = Store.open(spark, output_dir).folder("ingest")
    accepted = AppendTable(store.folder("accepted"), INGESTED)
    quarantine = AppendTable(store.folder("quarantine"), INGESTED)
    status = (
        when(col("id").isNull(), "no_id")
        .when(col("withdrawn"), "withdrawal")
        .when(~has_bits("bits"), "empty")
        .otherwise("accepted")
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_invalid = col("status").isin("no_id", "empty")
        normalized_bits = when(col("status") == "accepted", to_bit_set("bits"))
        accepted.write(
            batch_df.where(~is_invalid).withColumn("bits", normalized_bits), batch_id
        )
        quarantine.write(batch_df.where(is_invalid), batch_id)

    submissions = deduplicate_submissions(read_submission_stream(spark, data_dir))
    run_batches(submissions.withColumn("status", status), store, route_batch, interval)
    ingested = accepted.read().unionByName(
        quarantine.read().drop("bits"), allowMissingColumns=True
    )
    return ingested.select(
        "submission_id",
        "id",
        "status",
        to_comma_separated("bits").alias("bits"),
        array_size("bits").alias("popcount"),
    )


def stream_fingerprint_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each fingerprint's submission count, distinct id count, and first and last seen times."""
    store = Store.open(spark, output_dir).folder("registry")
    registry = UpsertTable(store.folder("fingerprints"), REGISTRY, ["bits"])
    # Deduplicate messages and (fingerprint, id) pairs separately. A plain count then gives the
    # distinct ids without keeping a growing list in each fingerprint's state.
    submissions = filter_molecule_submissions(read_submission_stream(spark, data_dir))
    new_ids = (
        submissions.selectExpr(
            "bits", "id", f"pmod(xxhash64(submission_id), {SALTS}) AS salt"
        )
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
    )
    events = (
        deduplicate_submissions(submissions)
        .drop("id")
        .unionByName(new_ids, allowMissingColumns=True)
    )
    fingerprint_stats = events.groupBy("bits").agg(
        count("submission_id").alias("submissions"),
        F.min("submission_id").alias("first_submission_id"),
        count("id").alias("distinct_ids"),
        F.min("submitted_at").alias("first_seen"),
        F.max("submitted_at").alias("last_seen"),
    )
    run_batches(
        fingerprint_stats, store, registry.write, interval, output_mode="update"
    )
    return registry.read().withColumn("bits", to_comma_separated("bits"))


def stream_library_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    tau: float = REPLICA_THRESHOLD,
) -> DataFrame:
    """Count each submitted molecule's replicas in the library and report the best match."""
    output = Store.open(spark, output_dir)
    store = output.for_settings("library_screen", tau=tau)
    results = AppendTable(store.folder("results"), SCREENED)
    library, _ = load_cached_library(output, data_dir)
    matcher = repeated_matcher(library, tau)

    def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = batch_df.selectExpr("submission_id AS id", "id AS own_id", "bits")
        queries = Collection(keyed_df, store_molecules=False)
        screened = screen(matcher(queries), queries, library)
        results.write(screened.withColumnRenamed("id", "submission_id"), batch_id)

    run_batches(
        read_molecule_submissions(spark, data_dir), store, screen_batch, interval
    )
    return results.read()


def stream_daily_replica_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    tau: float = 0.90,
) -> DataFrame:
    """Track the fraction of submitted molecules with a replica in the library, per day and lab."""
    output = Store.open(spark, output_dir)
    store = output.for_settings("replica_rate", tau=tau)
    key_cols = ["submitted_day", "lab"]
    daily_counts = UpsertTable(store.folder("days"), DAILY_COUNTS, key_cols)
    library, _ = load_cached_library(output, data_dir)
    matcher = repeated_matcher(library, tau)

    def upsert_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        queries = Collection(batch_df, store_molecules=False)
        matched = matcher(queries).selectExpr("set_id_a AS set_id", "true AS known")
        flagged = salted_join(
            queries.members, materialize(matched.distinct()), "set_id", "id", "left"
        )
        deltas = flagged.groupBy(key_cols).agg(
            count("*").alias("submissions"), count("known").alias("replicas")
        )
        combined = deltas.unionByName(
            daily_counts.read(before=batch_id).join(deltas, key_cols, "left_semi")
        )
        daily_counts.write(
            combined.groupBy(key_cols).sum().toDF(*deltas.columns), batch_id
        )

    submissions = (
        read_molecule_submissions(spark, data_dir)
        .dropna(subset=["submitted_at"])
        .select(
            col("submission_id").alias("id"),
            "bits",
            utc_day("submitted_at").alias("submitted_day"),
            coalesce("lab", lit("")).alias("lab"),
        )
    )
    run_batches(submissions, store, upsert_daily_counts, interval)
    return daily_counts.read().withColumn(
        "replica_share", expr("replicas / submissions")
    )


def stream_recent_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    tau: float = REPLICA_THRESHOLD,
) -> DataFrame:
    """Alert on near replicas that are submitted under different ids within a day of each other."""
    store = Store.open(spark, output_dir).for_settings("recent_pairs", tau=tau)
    history = DayTable(store.folder("history"), HISTORY_SCHEMA, "submission_id")
    alerts = AppendTable(store.folder("alerts"), RECENT_PAIRS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts.write(new_recent_pairs(batch_df, history, batch_id, tau), batch_id)
        history.write(batch_df, batch_id)

    submissions = read_molecule_submissions(spark, data_dir).dropna(
        subset=["id", "submitted_at"]
    )
    run_batches(
        submissions.withColumn("day", utc_day("submitted_at")),
        store,
        process_batch,
        interval,
    )
    return alerts.read()
