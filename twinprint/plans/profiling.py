"""Library profiling, key generation and sampling jobs that need no similarity search."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    size,
    when,
    xxhash64,
)

from twinprint.functions.bitsets import has_bits, popcount, to_bit_set
from twinprint.functions.counting import unordered_pair_count
from twinprint.functions.keys import sample_bucket, structure_checksum, structure_id
from twinprint.operators.estimates import background_quantiles
from twinprint.operators.evaluation import pruning_effect
from twinprint.operators.molecules import (
    resolve_molecules,
    get_valid_rows,
    value_of_min_set,
)
from twinprint.operators.sampling import (
    check_sample_limit,
    random_sample,
    require_molecules,
    structure_sample,
)
from twinprint.plans.inputs import library_molecules
from twinprint.settings import DATA_FRACTION, SAMPLE_LIMIT
from twinprint.sources.scratch import materialize
from twinprint.sources.tables import read_table

QUANTILE_PERCENTS = (5, 25, 50, 75, 95, 99)

# HyperLogLog sketches with 2**14 registers have a standard error below one percent.
SKETCH_PRECISION = 14


def hash_fraction_sample(
    spark: SparkSession, data_dir: str, fraction: float = DATA_FRACTION
) -> DataFrame:
    """Sample library rows by SMILES hash, so the result is deterministic across clusters."""
    sample_df = structure_sample(read_table(spark, data_dir, "fingerprints"), fraction)
    return sample_df.select("id", "smiles", sample_bucket("smiles").alias("bucket"))


def evaluation_sample(
    spark: SparkSession, data_dir: str, limit: int = SAMPLE_LIMIT
) -> DataFrame:
    """Sample the molecules used to compute exact similarity during evaluation."""
    check_sample_limit(limit)
    fingerprints_df = read_table(spark, data_dir, "fingerprints")
    require_molecules(get_valid_rows(fingerprints_df))
    # Counting needs only IDs and sampling is pushed below the shuffle, so little data is shuffled.
    sample_df = random_sample(resolve_molecules(fingerprints_df), limit)
    return sample_df.select("id", popcount("bits").alias("popcount"))


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate surrogate keys per SMILES, with collision flags and a count of registered IDs."""
    df = read_table(spark, data_dir, "fingerprints").dropna(subset=["smiles"])
    structures_df = df.groupBy("smiles").agg(
        count_distinct("id").alias("registered_ids")
    )

    def has_collision(key_col: str) -> Column:
        return count("*").over(Window.partitionBy(key_col)) > 1

    keyed_df = structures_df.withColumns(
        {"hash_id": structure_id("smiles"), "crc_id": structure_checksum(col("smiles"))}
    )
    return keyed_df.select(
        "smiles",
        "hash_id",
        "crc_id",
        has_collision("hash_id").alias("hash_collides"),
        has_collision("crc_id").alias("crc_collides"),
        "registered_ids",
    )


def id_smiles_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each molecule ID to its SMILES, flagging IDs with conflicting SMILES or fingerprints."""
    df = read_table(spark, data_dir, "fingerprints").dropna(subset=["id"])
    mapping_df = (
        df.withColumn("bits", to_bit_set("bits"))
        .groupBy("id")
        .agg(
            value_of_min_set("smiles"),
            count("*").alias("source_rows"),
            count_distinct("smiles").alias("distinct_smiles"),
            count_distinct(when(size("bits") > 0, col("bits"))).alias("distinct_sets"),
        )
    )
    has_conflict = expr("distinct_smiles > 1 OR distinct_sets > 1")
    return mapping_df.where("distinct_sets > 0").withColumn(
        "has_conflict", has_conflict
    )


def identical_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group molecules by identical fingerprint; multiple SMILES in a group indicate a collision."""
    groups_df = (
        library_molecules(spark, data_dir, "smiles")
        .groupBy("bits")
        .agg(
            F.min("id").alias("group_id"),
            count("*").alias("molecules"),
            popcount("bits").alias("popcount"),
            count_distinct("smiles").alias("distinct_smiles"),
            unordered_pair_count(count("*")).alias("num_pairs"),
        )
    )
    return groups_df.where("molecules > 1").drop("bits")


def popcount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw library rows by popcount, including empty fingerprints."""
    fingerprints_df = read_table(spark, data_dir, "fingerprints")
    histogram_df = fingerprints_df.groupBy(
        popcount(to_bit_set("bits")).alias("popcount")
    ).count()
    # Unpartitioned windows are safe here: the histogram has at most one row per possible popcount.
    total_rows = F.sum("count").over(Window.partitionBy())
    return histogram_df.select(
        "popcount",
        col("count").alias("row_count"),
        (col("count") / total_rows).alias("row_share"),
        (F.sum("count").over(Window.orderBy("popcount")) / total_rows).alias(
            "cumulative_share"
        ),
    )


def popcount_pruning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the molecule pairs pruned by the popcount bound alone at each threshold."""
    return pruning_effect(library_molecules(spark, data_dir))


def background_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate similarity quantiles of random pairs, for tuning thresholds and LSH banding."""
    return background_quantiles(
        materialize(library_molecules(spark, data_dir)), QUANTILE_PERCENTS
    )


def approx_scaffold_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct SMILES and fingerprint counts per scaffold in one HyperLogLog pass."""

    def approx_distinct_if(column: Column | str, condition: Column) -> Column:
        sketch = hll_sketch_agg(when(condition, xxhash64(column)), SKETCH_PRECISION)
        return hll_sketch_estimate(sketch)

    fingerprints_df = read_table(spark, data_dir, "fingerprints").dropna(
        subset=["scaffold"]
    )
    return fingerprints_df.groupBy("scaffold").agg(
        count("*").alias("row_count"),
        approx_distinct_if("smiles", col("smiles").isNotNull()).alias(
            "distinct_smiles"
        ),
        approx_distinct_if(to_bit_set("bits"), has_bits("bits")).alias("distinct_sets"),
    )
