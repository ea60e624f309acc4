"""Deterministic sampling. Membership depends on a row's key, never on its position in a file."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from twinprint.errors import InputError
from twinprint.functions.keys import (
    SAMPLE_BUCKETS,
    deterministic_uniform,
    sample_bucket,
)
from twinprint.settings import SAMPLE_LIMIT, SEED


def sample_bucket_count(fraction: float) -> int:
    """Return the number of percent buckets to sample: all of them unless ``0 < fraction < 1``."""
    if not 0 < fraction < 1:
        return SAMPLE_BUCKETS
    return math.ceil(Fraction(str(fraction)) * SAMPLE_BUCKETS)


def structure_sample(df: DataFrame, fraction: float) -> DataFrame:
    """Sample rows by their ``smiles`` bucket. Larger fractions yield supersets of smaller ones."""
    bucket_count = sample_bucket_count(fraction)
    return (
        df
        if bucket_count == SAMPLE_BUCKETS
        else df.where(sample_bucket("smiles") < bucket_count)
    )


def check_sample_limit(limit: int) -> None:
    if not 0 < limit <= SAMPLE_LIMIT:
        raise InputError(
            f"The sample limit must lie within 1..{SAMPLE_LIMIT}, not {limit}"
        )


def require_molecules(molecules: DataFrame) -> None:
    if molecules.isEmpty():
        raise InputError("There are no molecules to sample")


def random_sample(
    molecules: DataFrame, limit: int = SAMPLE_LIMIT, seed: int = SEED
) -> DataFrame:
    """Sample about ``limit`` molecules independently by id, or all if they fit within the limit."""
    check_sample_limit(limit)
    return molecules.where(
        deterministic_uniform(col("id"), seed) * molecules.count() < limit
    )
