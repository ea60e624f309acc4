"""Low-cost estimates of search workload, pair counts and background similarity."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from twinprint.functions.counting import unordered_pair_count, safe_divide, total
from twinprint.functions.keys import deterministic_uniform
from twinprint.functions.vectorized import with_bitmap, with_bitmap_similarity
from twinprint.operators.buckets import SETS_PER_BLOCK, bucket_entries
from twinprint.operators.collection import Collection, with_column_suffix
from twinprint.operators.covering import CoveringScheme
from twinprint.operators.pairs import aggregate_by_threshold
from twinprint.operators.search import match_sets, self_links
from twinprint.session import shuffle_partitions
from twinprint.settings import SEED

# Approximate number of sets in the first sample. The sample grows until the standard error is
# within the relative or the absolute tolerance.
INITIAL_SAMPLE_SIZE = 8_000
RELATIVE_TOLERANCE = 0.04
ABSOLUTE_TOLERANCE = 10

# Quantiles use at least this many pairs, and about this many comparisons per molecule.
BACKGROUND_PAIRS = 1_000_000
MIN_PARTNERS = 4


def search_workload(collection: Collection, tau: float) -> DataFrame:
    """Summarize the cost of an exact search at ``tau`` in one row, using bucket sizes and no join.

    ``entries`` is the number of shuffled rows, counting those in oversized buckets once per block.
    ``comparisons`` is the number of sketch comparisons, and ``comparison_share`` is its ratio to
    a brute-force all-pairs search.
    """
    entries = bucket_entries(collection.sets, CoveringScheme(collection.profile, tau))
    num_sets = lit(collection.profile.sets).cast("long")
    comparisons = total(unordered_pair_count(col("count")))
    return (
        entries.groupBy("key")
        .count()
        .agg(
            num_sets.alias("distinct_sets"),
            total(col("count") * ceil(col("count") / SETS_PER_BLOCK)).alias("entries"),
            coalesce(F.max("count"), lit(0)).alias("largest_bucket"),
            comparisons.alias("comparisons"),
            safe_divide(comparisons, num_sets / 2 * (num_sets - 1)).alias(
                "comparison_share"
            ),
        )
    )


def estimate_pair_counts(
    collection: Collection,
    thresholds: Sequence[float],
    first_draw: int = INITIAL_SAMPLE_SIZE,
) -> dict[float, int]:
    """Estimate the number of pairs at each threshold without a full self-join.

    Pairs of exact duplicates are counted exactly. For the rest, a sample of sets is searched
    against the whole library, and each link is weighted by its inverse inclusion probability.
    """
    duplicate_pairs = self_links(collection.sets).agg(total("pairs")).first()[0]
    sample_rate = first_draw / max(collection.size, 1)
    while True:
        sample_stats = _estimate_from_weighted_sample(
            collection, thresholds, sample_rate
        ).collect()
        estimates = {
            tau: duplicate_pairs + round(pairs) for tau, pairs, _ in sample_stats
        }
        # Add the variance of one extra link so a sample with no matches does not imply zero error.
        extra_variance = (1 - sample_rate) / sample_rate**2
        max_variance = {
            tau: max(RELATIVE_TOLERANCE * pairs, ABSOLUTE_TOLERANCE) ** 2
            for tau, pairs in estimates.items()
        }
        if sample_rate >= 1 or all(
            variance + extra_variance <= max_variance[tau]
            for tau, _, variance in sample_stats
        ):
            return estimates
        # Variance falls at least as fast as the sample grows, so one more iteration should suffice.
        sample_rate *= 1.5 * max(
            variance / max_variance[tau] + math.sqrt(extra_variance / max_variance[tau])
            for tau, _, variance in sample_stats
        )


def _estimate_from_weighted_sample(
    collection: Collection, thresholds: Sequence[float], sample_rate: float
) -> DataFrame:
    """Estimate ``(tau, pairs, variance)`` by sampling sets in proportion to their copies.

    Each link is attributed to the endpoint with more copies, which is more likely to be sampled.
    """

    def inclusion_probability(copies_col: str) -> Column:
        return least(col(copies_col) * sample_rate, lit(1.0))

    sampled = collection.sets.where(
        deterministic_uniform("set_id", SEED) < inclusion_probability("copies")
    )
    queries = sampled.selectExpr("set_id AS id", "bits", "copies AS weight")
    links = match_sets(
        Collection(queries, by=["weight"], store_molecules=False),
        collection,
        min(thresholds),
    )
    attributed = links.where(
        "weight_a > copies_b OR (weight_a = copies_b AND set_id_a < set_id_b)"
    )
    pairs_per_set = (
        attributed.withColumn("tau", explode(lit(list(thresholds))))
        .where("similarity >= tau")
        .groupBy("set_id_a", inclusion_probability("weight_a").alias("chance"), "tau")
        .agg(expr("sum(weight_a * copies_b)").alias("pairs"))
    )
    weighted_pairs = col("pairs") / col("chance")
    variance = weighted_pairs * weighted_pairs * (1 - col("chance"))
    return aggregate_by_threshold(
        pairs_per_set,
        lambda tau: [
            total(metric, col("tau") == tau) for metric in (weighted_pairs, variance)
        ],
        thresholds,
    )


def background_quantiles(molecules: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate ``(quantile_pct, similarity)`` over all pairs of molecules in linear time.

    Molecules are hashed into small buckets and compared within each, so all pairs are equally
    likely to be sampled. A library with few enough pairs uses one bucket and the result is exact.
    """
    num_molecules = molecules.count()
    num_buckets = max(
        1,
        min(
            math.comb(num_molecules, 2) // BACKGROUND_PAIRS,
            num_molecules // MIN_PARTNERS,
        ),
    )
    bucketed = with_bitmap(molecules).withColumn(
        "hand", pmod(xxhash64("id"), lit(num_buckets))
    )
    bucketed = bucketed.repartition(shuffle_partitions(molecules.sparkSession), "hand")
    join_condition = expr("hand_a = hand_b AND id_a < id_b")
    pairs = (
        with_column_suffix(bucketed, "_a")
        .hint("merge")
        .join(with_column_suffix(bucketed, "_b"), join_condition)
    )
    # Similarities are ratios of small integers, so the histogram does not grow with the data.
    histogram = with_bitmap_similarity(pairs).groupBy("similarity").count()
    cumulative_count = F.sum("count").over(Window.orderBy("similarity"))
    total_count = F.sum("count").over(Window.partitionBy())
    cdf = histogram.withColumn("percent", 100 * cumulative_count / total_count)
    quantiles = (
        struct(
            lit(percentile).alias("quantile_pct"),
            F.min(when(col("percent") >= percentile, col("similarity"))).alias(
                "similarity"
            ),
        )
        for percentile in percentiles
    )
    return cdf.agg(array(*quantiles).alias("quantiles")).select(inline("quantiles"))
