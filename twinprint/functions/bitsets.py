"""Column expressions for fingerprints, stored as sorted arrays of distinct bit positions ("sets").

Similarities are plain doubles. The quotient of two integers up to the fingerprint width is
correctly rounded, so 16/20 equals the literal 0.8 and threshold comparisons need no tolerance.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    exists,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from twinprint.errors import InputError
from twinprint.functions.counting import as_column, safe_divide
from twinprint.settings import FINGERPRINT_WIDTH


def _in_range(position: Column) -> Column:
    return position.between(0, FINGERPRINT_WIDTH - 1)


def to_bit_set(bits: Column | str) -> Column:
    """Normalize a raw bit array: drop null, duplicate and out-of-range positions, then sort."""
    raw_bits = as_column(bits).try_cast("array<int>")
    # Fast path: most arrays are already clean. The aggregate stays below FINGERPRINT_WIDTH only
    # if all positions are in range and strictly increasing.
    last_pos = aggregate(
        raw_bits,
        lit(-1),
        lambda prev, pos: when(pos > prev, pos).otherwise(FINGERPRINT_WIDTH),
    )
    cleaned = sort_array(array_distinct(F.filter(raw_bits, _in_range)))
    return coalesce(
        when(last_pos < FINGERPRINT_WIDTH, raw_bits),
        cleaned,
        array().cast("array<int>"),
    )


def has_bits(raw_bits: Column | str) -> Column:
    """Check whether a raw bit array has any valid position. Much cheaper than building the set."""
    return coalesce(exists(raw_bits, _in_range), lit(False))


def nonzero_cells(dense: Column) -> Column:
    """Return the nonzero or null elements of a dense array as ``(position, value)`` structs."""

    def to_sparse(values: Column) -> Column:
        def make_entry(pos: Column) -> Column:
            return struct(pos.alias("position"), values[pos].alias("value"))

        positions = sequence(lit(0), lit(FINGERPRINT_WIDTH - 1))
        nonzero_positions = F.filter(
            positions, lambda pos: ~values[pos].cast("double").eqNullSafe(0.0)
        )
        return transform(nonzero_positions, make_entry)

    # Bind the array to a lambda argument so it is evaluated once per row, regardless of how Spark
    # optimizes the plan.
    return transform(array(dense), to_sparse)[0]


def popcount(bits: Column | str) -> Column:
    """Return the number of set bits, or 0 for null."""
    return coalesce(array_size(bits), lit(0))


def with_similarity(pairs: DataFrame) -> DataFrame:
    """Add the Tanimoto ``similarity`` of ``bits_a`` and ``bits_b``: intersection over union.

    The similarity is 0 for two empty sets and null if either set is null.
    """
    # Exploding a one-element array keeps Spark from recomputing the intersection in later filters.
    overlap = expr("explode(array(array_size(array_intersect(bits_a, bits_b))))")
    similarity = expr("shared / greatest(size(bits_a) + size(bits_b) - shared, 1)")
    return (
        pairs.withColumn("shared", overlap)
        .withColumn("similarity", similarity)
        .drop("shared")
    )


def jaccard_distance() -> Column:
    """Convert the ``similarity`` column to a Jaccard distance."""
    return (1 - col("similarity")).alias("jaccard_distance")


def similarity_upper_bound(
    popcount_a: Column | str, popcount_b: Column | str
) -> Column:
    """Return the maximum possible similarity between sets of the given sizes."""
    return safe_divide(least(popcount_a, popcount_b), greatest(popcount_a, popcount_b))


def exact_threshold(tau: float) -> Fraction:
    """Validate the threshold and return its decimal value as a fraction for integer arithmetic."""
    if not 0 < tau <= 1:
        raise InputError(
            f"A similarity threshold must be above 0 and at most 1, not {tau}"
        )
    return Fraction(tau).limit_denominator(100_000)


def max_candidate_popcount(size: Column, tau: float) -> Column:
    """Return the largest popcount that can reach similarity ``tau`` with a set of ``size`` bits."""
    threshold = exact_threshold(tau)
    return floor(size * threshold.denominator / threshold.numerator).cast("int")


def floor_percent(similarity: Column) -> Column:
    """Convert a similarity to a percentage, rounded down.

    The epsilon prevents floating-point error from turning 29/100 into 28.
    """
    return floor(similarity * 100 + 1e-9).cast("int")


def to_comma_separated(numbers: Column | str) -> Column:
    """Format an integer array as a comma-separated string, such as ``3,17,2040``."""
    return array_join(as_column(numbers).cast("array<string>"), ",")
