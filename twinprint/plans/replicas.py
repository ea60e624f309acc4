"""Near-replica search jobs: all pairs, top pairs and per-molecule nearest neighbors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from twinprint.functions.bitsets import floor_percent
from twinprint.functions.counting import safe_divide
from twinprint.operators.estimates import estimate_pair_counts, search_workload
from twinprint.operators.evaluation import pairs_within_bound
from twinprint.operators.neighbors import (
    nearest_replicas,
    neighbor_banding,
    neighbor_lists,
)
from twinprint.operators.pairs import counts_by_percent
from twinprint.operators.sampling import check_sample_limit
from twinprint.operators.search import closest_links, link_sets
from twinprint.plans.inputs import load_cached_library, load_library, load_library_sets
from twinprint.settings import (
    DATA_FRACTION,
    REPLICA_THRESHOLD,
    SAMPLE_LIMIT,
    THRESHOLDS,
)
from twinprint.sources.scratch import materialize
from twinprint.sources.store import Store
from twinprint.sources.tables import create_report_df, union_with_key, table_path
from twinprint.stages.deduplication import TOP_DUPLICATES, write_top_duplicates
from twinprint.stages.evaluation import exact_pairs
from twinprint.stages.intake import IngestionPipeline


def exact_similarity_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tau: float = REPLICA_THRESHOLD,
) -> DataFrame:
    """Persist every near-replica pair in the library with its exact Tanimoto similarity."""
    library, store = load_cached_library(Store.open(spark, output_dir), data_dir)
    return exact_pairs(store, library, tau)


def truth_pairs_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = SAMPLE_LIMIT,
) -> DataFrame:
    """Persist all sampled pairs within the popcount bound and return their similarity histogram.

    Unlike a search, this also retains dissimilar pairs as ground truth for lower thresholds.
    """
    check_sample_limit(limit)
    output_store = Store.open(spark, output_dir)
    pipeline = IngestionPipeline(
        output_store, table_path(data_dir, "molecules"), allow_empty=True
    )
    sample_df = materialize(
        pipeline.working_set(DATA_FRACTION)["id", "bits"].orderBy("id").limit(limit)
    )

    def score_pairs() -> DataFrame:
        pairs_df = pairs_within_bound(sample_df, REPLICA_THRESHOLD)
        return pairs_df.withColumnRenamed("similarity", "exact_tanimoto")

    store = pipeline.store(DATA_FRACTION).for_settings(
        "truth", limit=limit, tau=REPLICA_THRESHOLD
    )
    similarity_pct = floor_percent(col("exact_tanimoto")).alias("similarity_pct")
    return (
        store.table("pairs")
        .obtain(score_pairs)
        .groupBy(similarity_pct)
        .agg(
            F.count("*").alias("num_pairs"),
            lit(sample_df.count()).cast("long").alias("sample_size"),
        )
    )


def top_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist and return the 100 most similar pairs per threshold, with both SMILES."""
    library = load_library(spark, data_dir, "smiles")
    links = closest_links(library, TOP_DUPLICATES, THRESHOLDS)
    pairs_by_tau = write_top_duplicates(
        Store.open(spark, output_dir), library, links, THRESHOLDS
    )
    return union_with_key(pairs_by_tau, "tau", "double")


def threshold_curve(
    spark: SparkSession, data_dir: str, lowest_pct: int = 80
) -> DataFrame:
    """Count pairs, paired molecules and exact-boundary pairs at each integer percent threshold."""
    library = load_library_sets(spark, data_dir)
    curve_df = counts_by_percent(link_sets(library, lowest_pct / 100), lowest_pct)
    return curve_df.withColumn(
        "dedup_fraction", safe_divide("num_pairs", lit(library.size))
    )


def estimate_replica_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pairs a full search would find, at a fraction of its cost."""
    library = load_library_sets(spark, data_dir)
    estimates = estimate_pair_counts(library, THRESHOLDS)
    rows = [(tau, library.size, pair_count) for tau, pair_count in estimates.items()]
    return create_report_df(
        spark, rows, "tau double, molecules bigint, estimated_pairs bigint"
    )


def exact_search_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact-search shuffle volume and comparisons per threshold, for cluster sizing."""
    library = load_library_sets(spark, data_dir)
    return union_with_key(
        {tau: search_workload(library, tau) for tau in THRESHOLDS}, "tau", "double"
    )


def nearest_replica(
    spark: SparkSession, data_dir: str, tau: float = REPLICA_THRESHOLD
) -> DataFrame:
    """Return each molecule's near-replica count and its nearest replica."""
    library = load_library(spark, data_dir)
    return nearest_replicas(library, link_sets(library, tau))


def approx_neighbor_graph(
    spark: SparkSession, data_dir: str, count: int = 5, floor: float = 0.60
) -> DataFrame:
    """Build an approximate k-NN graph with MinHash, at a cutoff well below the replica threshold."""
    library = load_library(spark, data_dir)
    links = link_sets(library, floor, neighbor_banding(spark, floor))
    return neighbor_lists(library, links, count)
