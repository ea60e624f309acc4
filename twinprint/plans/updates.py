"""Jobs that incrementally update the library, pairs and clusters from the submissions feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from twinprint.functions.bitsets import to_comma_separated
from twinprint.plans.inputs import library_molecules, get_library_store
from twinprint.settings import REPLICA_THRESHOLD, THRESHOLDS
from twinprint.sources.files import file_metadata_digest
from twinprint.sources.store import Store
from twinprint.sources.tables import read_table, table_path
from twinprint.stages.history import LibraryHistory
from twinprint.stages.upkeep import IncrementalLibrary


def _open_library(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> IncrementalLibrary:
    store = Store.open(spark, output_dir).folder("living_library")
    source_digest = file_metadata_digest(spark, table_path(data_dir, "fingerprints"))
    return IncrementalLibrary(store, library_molecules(spark, data_dir), source_digest)


def library_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge molecule inserts, updates and deletes into the stored library."""
    library = _open_library(spark, data_dir, output_dir)
    library.merge(read_table(spark, data_dir, "submissions"))
    status = when(col("submission_id").isNull(), "kept").when(
        col("is_original"), "replaced"
    )
    return library.molecules().select(
        "id",
        to_comma_separated("bits").alias("bits"),
        "submission_id",
        status.otherwise("added").alias("status"),
    )


def incremental_pair_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tau: float = REPLICA_THRESHOLD,
) -> DataFrame:
    """Refresh the stored pair table from the feed and return added, removed and changed pairs."""
    library = _open_library(spark, data_dir, output_dir)
    pair_view = library.pair_view(tau)
    library.merge(read_table(spark, data_dir, "submissions"))
    status = when(col("old_similarity").isNull(), "added").when(
        col("new_similarity").isNull(), "removed"
    )
    return pair_view.refresh().withColumn("status", status.otherwise("changed"))


def incremental_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, tau: float = 0.90
) -> DataFrame:
    """Refresh the stored clusters from the feed and return molecules whose cluster changed."""
    library = _open_library(spark, data_dir, output_dir)
    cluster_view = library.cluster_view(tau)
    library.merge(read_table(spark, data_dir, "submissions"))
    return cluster_view.refresh()


def redundancy_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the feed to report the library's daily size and redundancy."""
    output_store = Store.open(spark, output_dir)
    original_table = get_library_store(output_store, data_dir).table("original")
    molecules_df = original_table.obtain(lambda: library_molecules(spark, data_dir))
    history = LibraryHistory(output_store.folder("library_history"), molecules_df)
    history.record(read_table(spark, data_dir, "submissions"))
    return history.redundancy(THRESHOLDS)
