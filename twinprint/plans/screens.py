"""Jobs that deduplicate and verify pairs flagged by external screens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from twinprint.functions.bitsets import (
    jaccard_distance,
    popcount,
    similarity_upper_bound,
    with_similarity,
)
from twinprint.functions.keys import pair_key
from twinprint.operators.evaluation import precision_and_recall
from twinprint.operators.pairs import (
    aggregate_by_threshold,
    canonical_pairs,
    count_pairs,
    salted_join_pair_molecules,
    molecule_pairs,
    reaches,
)
from twinprint.operators.sampling import structure_sample
from twinprint.operators.search import link_sets
from twinprint.plans.inputs import (
    distinct_suspect_pairs,
    library_molecules,
    load_library,
)
from twinprint.settings import DATA_FRACTION, REPLICA_THRESHOLD
from twinprint.sources.scratch import materialize
from twinprint.sources.tables import read_table


def canonical_suspect_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flagged pairs, adding a pair key, flag count and distinct screen count."""
    flags_df = canonical_pairs(read_table(spark, data_dir, "suspect_pairs"))
    return flags_df.groupBy("id_a", "id_b").agg(
        pair_key("id_a", "id_b").alias("pair_id"),
        count("*").alias("flags"),
        count_distinct("screen").alias("screens"),
    )


def score_suspect_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flagged pairs to the library and score them; scores are null if an ID is unmatched."""
    molecules_df = materialize(library_molecules(spark, data_dir, "smiles"))
    pairs_df = salted_join_pair_molecules(
        distinct_suspect_pairs(spark, data_dir), molecules_df, "left"
    )
    popcount_a = popcount("bits_a")
    popcount_b = popcount("bits_b")
    both_matched = col("similarity").isNotNull()
    return with_similarity(pairs_df).select(
        "id_a",
        "id_b",
        "smiles_a",
        "smiles_b",
        popcount_a.alias("popcount_a"),
        popcount_b.alias("popcount_b"),
        col("similarity").alias("exact_tanimoto"),
        jaccard_distance(),
        when(both_matched, similarity_upper_bound(popcount_a, popcount_b)).alias(
            "upper_bound"
        ),
    )


def suspect_pairs_in_sample(
    spark: SparkSession, data_dir: str, fraction: float = DATA_FRACTION
) -> DataFrame:
    """Score the flagged pairs whose molecules are both in the sampled fraction of the library."""
    sample_df = structure_sample(
        library_molecules(spark, data_dir, "smiles"), fraction
    ).drop("smiles")
    pairs_df = salted_join_pair_molecules(
        distinct_suspect_pairs(spark, data_dir), materialize(sample_df)
    )
    return with_similarity(pairs_df).select("id_a", "id_b", "similarity")


def screen_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each screen's precision and recall against exact similarity at every threshold.

    Flagged pairs are scored directly, so ground-truth pairs are only counted, never enumerated.
    """
    library = load_library(spark, data_dir)
    flags_df = read_table(spark, data_dir, "suspect_pairs")
    true_counts = count_pairs(link_sets(library, REPLICA_THRESHOLD))
    flags_df = flags_df.select("screen", "id_a", "id_b").dropna(subset=["screen"])
    distinct_flags_df = canonical_pairs(flags_df).distinct()
    scored_df = with_similarity(
        salted_join_pair_molecules(distinct_flags_df, library.molecules)
    )
    # Add null-similarity rows so that screens with no valid pairs still appear in the report.
    all_screens_df = scored_df.unionByName(
        flags_df.select("screen"), allowMissingColumns=True
    )
    counts_df = aggregate_by_threshold(
        all_screens_df.groupBy("screen"),
        lambda tau: [
            count("similarity").alias("flagged_pairs"),
            lit(true_counts[tau]).cast("long").alias("true_replicas"),
            count_if(reaches(tau)).alias("true_positives"),
        ],
    )
    return counts_df.withColumns(precision_and_recall("flagged_pairs"))


def unflagged_replicas(
    spark: SparkSession, data_dir: str, tau: float = 0.90
) -> DataFrame:
    """Return the near-replica pairs that no screen has flagged."""
    library = load_library(spark, data_dir)
    pairs_df = molecule_pairs(link_sets(library, tau), library.members)
    return pairs_df.join(
        distinct_suspect_pairs(spark, data_dir), ["id_a", "id_b"], "left_anti"
    )
