"""MinHash models, signatures and LSH banding.

Two sets have the same MinHash with probability equal to their Jaccard similarity. A single hash is
not selective enough, since unrelated molecules share an eighth of their bits, so searches join on
bands: groups of hashes that must all match.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import MinHashLSH, MinHashLSHModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from twinprint.errors import InputError
from twinprint.functions.vectorized import SetBatch, to_list_array, map_set_batches
from twinprint.operators.collection import Profile
from twinprint.settings import SEED, FINGERPRINT_WIDTH

# The modulus of Spark MLlib's MinHash family.
HASH_PRIME = 2038074743

# Maximum expected number of unrelated sets per bucket for a banding to be selective enough.
BUCKET_BUDGET = 40

POSITION_BITS = (FINGERPRINT_WIDTH - 1).bit_length()
POSITIONS_PER_WORD = 63 // POSITION_BITS


def fit_mllib_minhash(
    spark: SparkSession, tables: int, seed: int = SEED
) -> MinHashLSHModel:
    """Fit MLlib's model with the given seed. Its coefficients do not depend on the input data."""
    estimator = MinHashLSH(
        inputCol="features", outputCol="hashes", numHashTables=tables, seed=seed
    )
    return estimator.fit(_singleton_vectors(spark))


def _singleton_vectors(spark: SparkSession) -> DataFrame:
    """Return the sets {0} and {1} as feature vectors."""
    df = spark.sql(
        "VALUES (0, array(1D, 0D)), (1, array(0D, 1D)) AS units (bit, cells)"
    )
    return df.select("bit", array_to_vector("cells").alias("features"))


@dataclass(frozen=True)
class MinHashModel:
    """MinHash model with one ``(a, b)`` per table, hashing as ``min(((bit+1)*a + b) % prime)``."""

    coefficients: tuple[tuple[int, int], ...]

    @classmethod
    def from_flat(cls, values: Sequence[int]) -> "MinHashModel":
        """Build a model from its serialized coefficients, ``[a0, b0, a1, b1, ...]``."""
        if not values or len(values) % 2 or None in values:
            raise InputError("A min-hash model needs two coefficients for each table")
        return cls(tuple(zip(values[0::2], values[1::2], strict=True)))

    @classmethod
    def fit(cls, spark: SparkSession, tables: int, seed: int = SEED) -> "MinHashModel":
        """Return the model that MLlib's ``MinHashLSH`` fits with the given seed."""
        return cls.from_mllib(spark, fit_mllib_minhash(spark, tables, seed))

    @classmethod
    def from_mllib(cls, spark: SparkSession, fitted: MinHashLSHModel) -> "MinHashModel":
        """Recover MLlib's private coefficients from its hashes of {0} (a + b) and {1} (2a + b)."""
        hashes = dict(
            fitted.transform(_singleton_vectors(spark))
            .select("bit", "hashes")
            .collect()
        )
        hashes_0, hashes_1 = (
            np.array([table[0] for table in hashes[bit]], np.int64) for bit in (0, 1)
        )
        a = (hashes_1 - hashes_0) % HASH_PRIME
        b = (2 * hashes_0 - hashes_1) % HASH_PRIME
        return cls(tuple(zip(a.tolist(), b.tolist(), strict=True)))

    @classmethod
    def joined(cls, models: Iterable["MinHashModel"]) -> "MinHashModel":
        """Concatenate the tables of several models to compute all their hashes in one pass."""
        return cls(tuple(table for model in models for table in model.coefficients))

    @property
    def tables(self) -> int:
        return len(self.coefficients)

    def flat(self) -> list[int]:
        return [coefficient for table in self.coefficients for coefficient in table]

    def hashes(self, sets: SetBatch) -> np.ndarray:
        """Return a MinHash matrix with one row per set and one column per table."""
        return sets.fold(np.minimum, self._by_position().astype(np.int32), HASH_PRIME)

    def winners(self, sets: SetBatch) -> np.ndarray:
        """Return the first bit position that produces each MinHash. Sets must be nonempty."""
        positions = self.hashes(sets)
        for table, table_hashes in enumerate(self._by_position().T):
            unique_hashes, first_positions = np.unique(table_hashes, return_index=True)
            positions[:, table] = first_positions[
                np.searchsorted(unique_hashes, positions[:, table])
            ]
        return positions

    def _by_position(self) -> np.ndarray:
        a, b = np.array(self.coefficients, np.int64).T
        return (np.arange(1, FINGERPRINT_WIDTH + 1)[:, None] * a + b) % HASH_PRIME

    def signature(self, bits: Column | str) -> Column:
        """Return the MinHash signature of a nonempty set as an array in table order."""
        return map_set_batches(
            lambda sets: to_list_array(self.hashes(sets)), "array<int>", bits
        )

    def agreeing(self) -> Column:
        """Count the tables in which ``bits_a`` and ``bits_b`` have the same hash."""
        return Banding.consecutive(self, 1).agreeing()


@dataclass(frozen=True)
class Banding:
    """LSH scheme with one join key per band. ``bands`` lists each band's table indices."""

    model: MinHashModel
    bands: tuple[tuple[int, ...], ...]

    # Sets with no matching band must not become candidates through a key collision.
    key_bits = 32

    @classmethod
    def consecutive(cls, model: MinHashModel, width: int) -> "Banding":
        """Split the model's tables into bands of ``width`` consecutive tables."""
        starts = range(0, model.tables - width + 1, width)
        return cls(model, tuple(tuple(range(start, start + width)) for start in starts))

    @classmethod
    def widest(cls, model: MinHashModel, tau: float, max_miss_rate: float) -> "Banding":
        """Choose the widest power-of-two bands whose miss rate at ``tau`` is within the limit.

        The choice is data-independent, so whether a pair is found depends only on its two sets.
        """
        widths = (1 << power for power in range(model.tables.bit_length()))
        valid_widths = (
            w for w in widths if (1 - tau**w) ** (model.tables // w) <= max_miss_rate
        )
        return cls.consecutive(model, max(valid_widths, default=1))

    def suits(self, profile: Profile) -> bool:
        """Return whether the expected unrelated sets per bucket stay within ``BUCKET_BUDGET``."""
        frequencies = profile.shares
        background_similarity = (frequencies**2).sum() / (
            frequencies * (2 - frequencies)
        ).sum()
        return (
            profile.sets * background_similarity ** len(self.bands[0]) <= BUCKET_BUDGET
        )

    def key_matrix(self, sets: SetBatch) -> np.ndarray:
        """Return a matrix of join keys with one row per set and one column per band."""
        tables = np.array(self.bands).T
        hashes = self.model.hashes(sets)
        factors = np.random.RandomState(SEED).randint(
            2**63, size=tables.shape, dtype=np.int64
        )
        return sum(
            hashes[:, table] * factor
            for table, factor in zip(tables, factors, strict=True)
        )

    def keys(self, bits: Column | str) -> Column:
        """Return the join keys of a set as an array of longs."""
        return map_set_batches(self.batch_keys, "array<long>", bits)

    def batch_keys(self, sets: SetBatch) -> pa.Array:
        """Return the join keys for a batch of nonempty sets."""
        return to_list_array(self.key_matrix(sets))

    def key_count(self, profile: Profile) -> int:
        """Return the total number of join keys across a collection's sets."""
        return profile.sets * len(self.bands)

    def agreeing(self) -> Column:
        """Count the bands in which all hashes of ``bits_a`` and ``bits_b`` match."""

        def count_matching_bands(sets_a: pa.Array, sets_b: pa.Array) -> pa.Array:
            hashes_a = self.model.hashes(SetBatch.from_arrow(sets_a))
            hashes_b = self.model.hashes(SetBatch.from_arrow(sets_b))
            matches = (hashes_a == hashes_b)[:, np.array(self.bands)]
            return pa.array(matches.all(axis=2).sum(axis=1), pa.int32())

        return arrow_udf(count_matching_bands, "int")("bits_a", "bits_b")


def bucket_sizes(sets: DataFrame, model: MinHashModel, width: int = 1) -> DataFrame:
    """Return ``(band, hash_0, ..., molecules)``, the molecule count per bucket of each band.

    Each band has ``width`` consecutive tables. With wide bands, nearly every set gets its own
    buckets, so hashes are shuffled as their source bit positions, packed several per word.
    """
    num_bands = model.tables // width
    num_words = -(-width // POSITIONS_PER_WORD)
    word_slots = [divmod(index, POSITIONS_PER_WORD) for index in range(width)]

    def pack_positions(batch: SetBatch) -> pa.Array:
        positions = model.winners(batch)[:, : num_bands * width].astype(np.int64)
        packed = np.zeros((len(positions), num_bands * num_words), np.int64)
        for index, (word, slot) in enumerate(word_slots):
            packed[:, word::num_words] |= (
                positions[:, index::width] << slot * POSITION_BITS
            )
        return to_list_array(packed)

    def build_hash_expr(index: int, word: int, slot: int) -> str:
        position = f"(shiftright(word_{word}, {slot * POSITION_BITS}) & {2**POSITION_BITS - 1})"
        band_coefficients = zip(*model.coefficients[index::width], strict=True)
        a, b = (
            f"array({', '.join(map(str, values))})[band]"
            for values in band_coefficients
        )
        return f"int(pmod(({position} + 1) * {a} + {b}, {HASH_PRIME})) AS hash_{index}"

    banded = sets.withColumn(
        "words", map_set_batches(pack_positions, "array<long>", "bits")
    ).selectExpr("*", f"explode(sequence(0, {num_bands - 1})) AS band")
    word_cols = (
        expr(f"words[band * {num_words} + {index}] AS word_{index}")
        for index in range(num_words)
    )
    sizes = banded.groupBy("band", *word_cols).agg(F.sum("copies").alias("molecules"))
    hash_exprs = (
        build_hash_expr(index, *word_slot) for index, word_slot in enumerate(word_slots)
    )
    return sizes.selectExpr("band", *hash_exprs, "molecules")
