"""Clean and deduplicate raw rows into molecules with exactly one nonempty bit set per id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, struct, when

from twinprint.functions.bitsets import has_bits, to_bit_set
from twinprint.functions.vectorized import with_encoded_bits, with_decoded_bits

# Valid synthetic accessibility values: scores range from easy to hard, and label 1 means hard.
SCORE_RANGE = (1.0, 10.0)
EASY, HARD = 0, 1


def _valid_value(attribute: str) -> Column:
    value = col(attribute)
    if attribute == "sa_score":
        return when(value.between(*SCORE_RANGE), value)
    if attribute == "sa_label":
        return when(value.isin(EASY, HARD), value)
    return value


def _set_ordering_key(attribute: str) -> Column:
    value = col(attribute)
    return struct("bits", value.isNull(), value.alias("value"))


def value_of_min_set(attribute: str) -> Column:
    """Aggregate to the minimum non-null ``attribute`` among rows with the minimum nonempty set."""
    return F.min(when(size("bits") > 0, _set_ordering_key(attribute)))["value"].alias(
        attribute
    )


def get_valid_rows(df: DataFrame, *attributes: str) -> DataFrame:
    """Return cleaned rows with an id and a nonempty set. Invalid attribute values become null."""
    return df.where(col("id").isNotNull() & has_bits("bits")).select(
        "id",
        to_bit_set("bits").alias("bits"),
        *(_valid_value(a).alias(a) for a in attributes)
    )


def resolve_molecules(df: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate to one ``(id, bits, *attributes)`` row per id with a valid fingerprint.

    An id with several fingerprints keeps the lexicographically smallest, along with each
    attribute's minimum valid value among the rows with that fingerprint. The result is independent
    of row order, and Spark partially aggregates before the shuffle, so repeated ids cause no skew.
    """
    agg_exprs = (
        F.min(_set_ordering_key(attribute))["value"].alias(attribute)
        for attribute in attributes
    )
    by_id = with_encoded_bits(get_valid_rows(df, *attributes)).groupBy("id")
    return with_decoded_bits(by_id.agg(F.min("bits").alias("bits"), *agg_exprs))


def resolve_distinct_sets(df: DataFrame) -> DataFrame:
    """Return ``(bits, set_id, copies)`` for the distinct sets of ``resolve_molecules``.

    ``set_id`` is the set's minimum molecule id. The sets stay encoded through both shuffles.
    """
    molecules = (
        with_encoded_bits(get_valid_rows(df))
        .groupBy("id")
        .agg(F.min("bits").alias("bits"))
    )
    sets = molecules.groupBy("bits").agg(
        F.min("id").alias("set_id"), count("*").alias("copies")
    )
    return with_decoded_bits(sets)
