"""Molecules grouped by identical fingerprint.

Search, counting and clustering run on deduplicated sets, each weighted by its number of copies.
A fingerprint shared by a third of the library is therefore processed as one row, and is expanded
back to its molecules only when a result needs their ids.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from twinprint.functions.vectorized import with_encoded_bits, with_decoded_bits
from twinprint.operators.skew import salted_join
from twinprint.session import shuffle_partitions
from twinprint.settings import FINGERPRINT_WIDTH
from twinprint.sources.scratch import materialize
from twinprint.sources.store import Store

# Joins salt the members of a set into blocks of this size, up to MAX_BLOCKS blocks per set.
MEMBERS_PER_BLOCK = 128
MAX_BLOCKS = 20_000


@dataclass(frozen=True)
class Profile:
    """Fixed-size statistics of distinct sets, used only to tune search performance."""

    sets_by_popcount: np.ndarray
    sets_by_position: np.ndarray

    @classmethod
    def of(cls, sets: DataFrame) -> "Profile":
        # Compute both histograms in one pass by placing the popcount slots after the positions.
        slots = explode(array_append("bits", F.size("bits") + FINGERPRINT_WIDTH)).alias(
            "slot"
        )
        histogram = np.zeros(2 * FINGERPRINT_WIDTH + 1, np.int64)
        for slot, count in sets.select(slots).groupBy("slot").count().collect():
            histogram[slot] = count
        return cls(histogram[FINGERPRINT_WIDTH:], histogram[:FINGERPRINT_WIDTH])

    @property
    def sets(self) -> int:
        return int(self.sets_by_popcount.sum())

    @property
    def shares(self) -> np.ndarray:
        """The fraction of sets containing each bit position, smoothed to avoid 0 and 1."""
        return (self.sets_by_position + 0.01) / (self.sets + 1)

    def popcount_quantile(self, quantile: float) -> int:
        return int(
            np.searchsorted(np.cumsum(self.sets_by_popcount), quantile * self.sets)
        )


class Collection:
    """Molecules ``(id, bits, ...)`` with unique ids and clean nonempty sets, plus derived views.

    Each view is computed lazily and then persisted as a table.

    Args:
        molecules: the molecules, with any attribute columns.
        by: non-null columns to include in the deduplication key along with ``bits``.
        store_molecules: persist a copy of ``molecules``. Disable if they are cheap to read
            again, or if only ``sets`` will be used.
        store: where views are persisted; defaults to a new scratch directory. Existing views are
            reused without validation, so the directory must be exclusive to these molecules.
    """

    def __init__(
        self,
        molecules: DataFrame,
        by: Sequence[str] = (),
        store_molecules: bool = True,
        store: Store | None = None,
    ):
        self._source = molecules
        self._identity = ["bits", *by]
        self._store_molecules = store_molecules
        self._store = store or Store.open(molecules.sparkSession)

    @classmethod
    def of_sets(cls, sets: DataFrame) -> "Collection":
        """Create a collection from precomputed ``sets``. Extra columns carry over to the links."""
        collection = cls(sets.selectExpr("set_id AS id", "bits"))
        collection.sets = materialize(sets)
        return collection

    def keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the named view, building it only if it is not already persisted."""
        return self._store.working_table(name).obtain(build)

    @cached_property
    def molecules(self) -> DataFrame:
        return (
            with_decoded_bits(self._compact_molecules)
            if self._store_molecules
            else self._source
        )

    @cached_property
    def _compact_molecules(self) -> DataFrame:
        encoded = with_encoded_bits(self._source)
        return (
            self.keep("compact_molecules", lambda: encoded)
            if self._store_molecules
            else encoded
        )

    @cached_property
    def sets(self) -> DataFrame:
        """Distinct sets as ``(bits, *by, set_id, copies)``; ``set_id`` is the minimum member id."""
        aggregates = F.min("id").alias("set_id"), F.count("*").alias("copies")
        grouped = self._compact_molecules.groupBy(self._identity)
        return self.keep("sets", lambda: with_decoded_bits(grouped.agg(*aggregates)))

    @cached_property
    def members(self) -> DataFrame:
        """The molecules with ``set_id`` and ``copies`` in place of their bits."""
        return self.keep("members", self._name_sets)

    @cached_property
    def member_ids(self) -> DataFrame:
        """The members' ``(id, set_id, copies)``, computed without shuffling their attributes."""
        columns = ["id", "set_id", "copies"]
        if {*self._source.columns} == {"id", "bits"} or self._store.table(
            "members"
        ).is_finished():
            return self.members.select(columns)
        return self.keep("member_ids", lambda: self._name_sets().select(columns))

    def per_molecule(self, df: DataFrame) -> DataFrame:
        """Expand set-level rows to one per member ``id``. Singleton sets use their ``set_id``."""
        expanded = expand_to_members(
            df, self.member_ids.where("copies > 1"), how="left"
        )
        return expanded.withColumn("id", expr("if(copies = 1, set_id, id)")).dropna(
            subset=["id"]
        )

    def _name_sets(self) -> DataFrame:
        # Join on a 128-bit digest instead of the bits, which would dominate the shuffle size.
        digest_cols = {
            f"digest_{seed}": xxhash64(lit(seed), *self._identity) for seed in (1, 2)
        }
        duplicate_sets = (
            self.sets.where("copies > 1").withColumns(digest_cols).drop(*self._identity)
        )
        molecules = self.molecules.withColumns(digest_cols).drop("bits")
        key_counts = duplicate_sets.withColumnRenamed("copies", "count")
        joined = salted_join(
            molecules, duplicate_sets, list(digest_cols), "id", "left", key_counts
        )
        return joined.drop(*digest_cols).withColumns(
            {"set_id": coalesce("set_id", "id"), "copies": coalesce("copies", lit(1))}
        )

    @cached_property
    def profile(self) -> Profile:
        return Profile.of(self.sets)

    @cached_property
    def size(self) -> int:
        """The number of molecules."""
        return self.sets.agg(F.sum("copies")).first()[0] or 0


def with_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name to identify one side of a pair."""
    return df.toDF(*(name + suffix for name in df.columns))


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys`` on all columns of ``keys``.

    The keys are materialized first so Spark knows their size. If they are small enough, it
    broadcasts them and scans ``df`` without a shuffle.
    """
    return df.join(materialize(keys.distinct()), keys.columns, "left_semi")


def _block_count(copies_col: str) -> Column:
    return least(ceil(col(copies_col) / MEMBERS_PER_BLOCK), lit(MAX_BLOCKS))


def expand_to_members(
    df: DataFrame, members: DataFrame, suffix: str = "", how: str = "inner"
) -> DataFrame:
    """Expand each set-level row to one row per member of that set.

    ``df`` must have ``set_id`` and ``copies`` columns with ``suffix`` appended; member columns are
    added with the same suffix. Large sets are salted into blocks, and the partition count is
    fixed because Spark would size it by the join's small input, not its large output.
    """
    join_keys = ["set_id" + suffix, "block" + suffix]
    all_blocks = explode(sequence(lit(0), _block_count("copies" + suffix) - 1))
    member_block = pmod(xxhash64("id"), _block_count("copies"))
    return (
        df.withColumn(join_keys[1], all_blocks)
        .repartition(shuffle_partitions(df.sparkSession), *join_keys)
        .join(
            with_column_suffix(
                members.withColumn("block", member_block).drop("copies"), suffix
            ),
            join_keys,
            how,
        )
        .drop(join_keys[1])
    )
