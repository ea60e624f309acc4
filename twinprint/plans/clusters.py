"""Jobs that cluster near duplicates and deduplicate the library."""

from pyspark.sql import DataFrame, SparkSession

from twinprint.functions.bitsets import to_comma_separated
from twinprint.operators import families
from twinprint.operators.collection import expand_to_members
from twinprint.operators.diversity import pick_diverse
from twinprint.operators.search import spanning_edges
from twinprint.plans.inputs import load_library, load_library_sets
from twinprint.settings import REPLICA_THRESHOLD, THRESHOLDS
from twinprint.sources.store import Store


def replica_clusters(
    spark: SparkSession, data_dir: str, tau: float = REPLICA_THRESHOLD
) -> DataFrame:
    """Assign each molecule to its connected component in the near-duplicate graph."""
    return families.cluster_molecules(load_library(spark, data_dir), tau)


def true_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the molecules that deduplication would remove; pair counts overstate this number."""
    return families.duplicate_counts(load_library_sets(spark, data_dir), THRESHOLDS)


def cluster_cohesion(
    spark: SparkSession, data_dir: str, tau: float = REPLICA_THRESHOLD
) -> DataFrame:
    """Compute cohesion metrics to distinguish dense clusters from long chains before merging."""
    return families.cohesion(load_library_sets(spark, data_dir), tau)


def leader_selection(
    spark: SparkSession, data_dir: str, tau: float = REPLICA_THRESHOLD
) -> DataFrame:
    """Select cluster leaders so that each molecule is a direct near duplicate of its leader."""
    return families.pick_leaders(load_library(spark, data_dir), tau)


def diverse_screening_set(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Select a maximally diverse subset and count the molecules that each pick represents."""
    return pick_diverse(load_library_sets(spark, data_dir), count)


def deduplicated_library(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, tau: float = 0.95
) -> DataFrame:
    """Write the library with the lowest id per cluster, and a map of removed to surviving ids."""
    output = Store.open(spark, output_dir)
    library = load_library(spark, data_dir, "smiles")
    sets = families.cluster_sets(library, spanning_edges(library, [tau])).drop("bits")
    removed = expand_to_members(sets.where("cluster_size > 1"), library.members).where(
        "id != cluster_id"
    )
    output.table("removed_molecules").publish(
        removed.selectExpr("id", "cluster_id AS survivor_id")
    )
    roots = sets.where("set_id = cluster_id")
    survivors = roots.selectExpr("set_id AS id", "cluster_size - 1 AS removed")
    deduped = output.table("deduplicated_library").publish(
        library.molecules.join(survivors, "id")
    )
    return deduped.select(
        "id", "smiles", to_comma_separated("bits").alias("bits"), "removed"
    )
