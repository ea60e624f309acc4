"""Jobs that analyze near duplicates by ring scaffold and synthetic accessibility (SA)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from twinprint.functions.keys import structure_id
from twinprint.operators import labels, learning, scaffolds
from twinprint.operators.collection import Collection
from twinprint.plans.inputs import library_molecules, load_library
from twinprint.settings import REPLICA_THRESHOLD, THRESHOLDS
from twinprint.sources.scratch import materialize
from twinprint.sources.store import Store
from twinprint.sources.tables import read_table, table_path
from twinprint.stages.intake import IngestionPipeline


def scaffold_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the Murcko scaffold of each structure in ``molecules``, which has no scaffold column.

    ``status`` is ``ring_system``, ``acyclic`` (empty scaffold) or ``unreadable`` (null scaffold).
    """
    smiles_df = read_table(spark, data_dir, "molecules").select("smiles").dropna()
    structures = smiles_df.groupBy("smiles").agg(F.count("*").alias("source_rows"))
    scaffold = col("scaffold")
    status = when(scaffold == "", "acyclic").when(scaffold.isNull(), "unreadable")
    return scaffolds.with_derived_scaffold(structures).select(
        structure_id("smiles").alias("id"),
        "smiles",
        "scaffold",
        status.otherwise("ring_system").alias("status"),
        "source_rows",
    )


def scaffold_replica_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tau: float = REPLICA_THRESHOLD,
) -> DataFrame:
    """Write per-scaffold counts of near-duplicate pairs within and across scaffolds."""
    summary = scaffolds.replica_summary(load_library(spark, data_dir, "scaffold"), tau)
    return (
        Store.open(spark, output_dir)
        .table("scaffold_analysis/summary")
        .publish(summary)
    )


def derived_scaffold_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tau: float = REPLICA_THRESHOLD,
) -> DataFrame:
    """Write the scaffold summary for the ``molecules`` table, deriving scaffolds from SMILES."""
    output = Store.open(spark, output_dir)
    molecules = IngestionPipeline(
        output, table_path(data_dir, "molecules")
    ).working_set()
    scaffolds_df = scaffolds.with_derived_scaffold(molecules).select(
        "id", "bits", "scaffold"
    )
    summary = scaffolds.replica_summary(Collection(scaffolds_df), tau)
    return output.table("scaffold_analysis/derived_summary").publish(summary)


def scaffold_hops(
    spark: SparkSession, data_dir: str, tau: float = REPLICA_THRESHOLD
) -> DataFrame:
    """List pairs of different scaffolds linked by near duplicates, each with its closest match."""
    return scaffolds.hops(load_library(spark, data_dir, "scaffold"), tau)


def scaffold_top_pairs(
    spark: SparkSession, data_dir: str, count: int = 25, tau: float = REPLICA_THRESHOLD
) -> DataFrame:
    """List the most similar pairs within each scaffold, for review by chemical series."""
    ranked = scaffolds.top_pairs_within(
        library_molecules(spark, data_dir, "scaffold"), tau, count
    )
    return ranked.selectExpr(
        "scaffold", "rank AS pair_rank", "id_a", "id_b", "similarity"
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure SA label and score agreement between near duplicates."""
    return labels.agreement(
        load_library(spark, data_dir, "sa_label", "sa_score"), THRESHOLDS
    )


def replica_bit_effects(
    spark: SparkSession, data_dir: str, tau: float = REPLICA_THRESHOLD
) -> DataFrame:
    """Measure each bit's association with SA score, using near duplicates that differ in it."""
    return labels.bit_effects(library_molecules(spark, data_dir, "sa_score"), tau)


def label_conflicts(spark: SparkSession, data_dir: str, tau: float = 0.90) -> DataFrame:
    """List near-duplicate pairs with conflicting SA labels (one easy, one hard to synthesize)."""
    molecules = materialize(library_molecules(spark, data_dir, "sa_label", "sa_score"))
    return labels.find_label_conflicts(molecules, tau)


def neighbor_score_fill(
    spark: SparkSession, data_dir: str, tau: float = REPLICA_THRESHOLD
) -> DataFrame:
    """Impute missing SA scores from the scores of near duplicates."""
    return labels.impute_missing_scores(
        materialize(library_molecules(spark, data_dir, "sa_score")), tau
    )


def sa_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on fingerprints and predict the SA label of every molecule."""
    predicted = learning.predict_labels(
        materialize(library_molecules(spark, data_dir, "sa_label"))
    )
    return predicted.select(
        "id", "held_out", "sa_label", "probability", "predicted_label"
    )


def sa_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regression model on fingerprints and predict the SA score of every molecule."""
    predicted = learning.predict_scores(
        materialize(library_molecules(spark, data_dir, "sa_score"))
    )
    return predicted.select("id", "held_out", "sa_score", "predicted_score")
