"""Deterministic keys for structures and pairs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    crc32,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

SAMPLE_BUCKETS = 100


def structure_id(smiles: Column | str) -> Column:
    """Return a structure's surrogate key: the signed XXH64 hash (seed 42) of its raw SMILES."""
    return xxhash64(smiles)


def structure_checksum(smiles: Column) -> Column:
    """Return a structure's CRC32 key, for systems that cannot compute XXH64."""
    return crc32(smiles.cast("binary"))


def sample_bucket(smiles: Column | str) -> Column:
    """Return the hash bucket (0 to 99) that determines which data fractions include a structure."""
    return pmod(structure_id(smiles), lit(SAMPLE_BUCKETS)).cast("int")


def pair_key(id_a: Column | str, id_b: Column | str) -> Column:
    """Return a pair's string key, such as ``17_42``. Joins use the two numeric ids instead."""
    return concat_ws("_", id_a, id_b)


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``key`` and ``seed``.

    Unlike ``rand``, the result is stable across clusters, partitionings and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)
