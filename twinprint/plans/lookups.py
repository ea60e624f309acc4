"""Similarity search jobs that match external query molecules against the library."""

from pyspark.sql import DataFrame, SparkSession

from twinprint.operators.collection import Collection
from twinprint.operators.neighbors import closest_molecules
from twinprint.operators.pairs import cross_pairs
from twinprint.operators.search import match_raw_rows, match_sets
from twinprint.plans.inputs import load_cached_library, library_molecules, load_probes
from twinprint.settings import REPLICA_THRESHOLD
from twinprint.sources.store import Store
from twinprint.sources.tables import read_table, table_path
from twinprint.stages.index import SearchIndex
from twinprint.stages.intake import IngestionPipeline


def probe_range_search(
    spark: SparkSession, data_dir: str, tau: float = REPLICA_THRESHOLD
) -> DataFrame:
    """Find all near duplicates of each probe."""
    probes = load_probes(spark, data_dir)
    raw_df = read_table(spark, data_dir, "fingerprints")
    matches = match_raw_rows(probes, raw_df, tau, "smiles")
    return matches.selectExpr(
        "id_a AS probe_id", "id_b AS id", "smiles_b AS smiles", "similarity"
    )


def probe_top_neighbors(
    spark: SparkSession, data_dir: str, count: int = 25
) -> DataFrame:
    """Rank each probe's exact nearest neighbors, with no similarity threshold."""
    probes = load_probes(spark, data_dir)
    molecules = library_molecules(spark, data_dir)
    neighbors = closest_molecules(probes, molecules, count)
    return neighbors.toDF("probe_id", "neighbor_rank", "id", "similarity")


def approx_probe_neighbors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 25,
    floor: float = 0.60,
) -> DataFrame:
    """Find each probe's approximate nearest neighbors, building the library's index if missing."""
    library, store = load_cached_library(Store.open(spark, output_dir), data_dir)
    neighbors = SearchIndex(store, library, floor).search(
        load_probes(spark, data_dir), count
    )
    return neighbors.selectExpr("id_a AS probe_id", "id_b AS id", "similarity")


def cross_library_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tau: float = REPLICA_THRESHOLD,
) -> DataFrame:
    """Match the incoming ``molecules`` table against the library to find near duplicates."""
    output = Store.open(spark, output_dir)
    pipeline = IngestionPipeline(output, table_path(data_dir, "molecules"))
    incoming = Collection(
        pipeline.working_set().select("id", "bits"), store_molecules=False
    )
    library, _ = load_cached_library(output, data_dir)
    matches = cross_pairs(
        match_sets(incoming, library, tau), incoming.members, library.members
    )
    return matches.selectExpr("id_a AS incoming_id", "id_b AS library_id", "similarity")
