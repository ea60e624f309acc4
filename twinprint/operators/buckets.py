"""Equi-joins that generate candidate pairs of sets.

A key scheme assigns each set a few join keys, and each key becomes a fixed-width entry that omits
the set's bits. Entries with the same key form a bucket. The join condition compares their sizes and
128-bit sketches, which rejects nearly every unrelated pair in a few CPU instructions with no false
negatives. Only the remaining pairs are joined back to their sets, once, for verification. Large
collections use the same buckets, but are processed as ``parcels``.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from twinprint.functions.bitsets import exact_threshold, with_similarity
from twinprint.functions.keys import deterministic_uniform
from twinprint.functions.vectorized import (
    SetBatch,
    with_decoded_pair_bits,
    pack_bitmap,
    delta_encode,
)
from twinprint.operators.collection import Profile, with_column_suffix
from twinprint.sources import scratch

# A bucket with more sets than this is split into blocks, and each pair of blocks gets its own join
# key. Oversized buckets are detected from a sample of the sets; the join still covers all sets.
SETS_PER_BLOCK = 2_000
CENSUS_SHARE = 0.01
CENSUS_SEED = 7


class KeyScheme(Protocol):
    """Generates the join keys that assign sets to buckets."""

    # Number of key hash bits stored in a parcel, at most 32.
    key_bits: int

    def keys(self, bits: Column | str) -> Column: ...

    def batch_keys(self, sets: SetBatch) -> pa.Array: ...

    def key_count(self, profile: Profile) -> int: ...


def bucket_entries(
    sets: DataFrame, scheme: KeyScheme, meet_in: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per set and ``key``, with the set's id, popcount and sketch.

    With ``meet_in``, each key is emitted once per listed column, scoped to that column's value.
    """
    keyed = sets.withColumns(
        {"keys": scheme.keys("bits"), "sketch": pack_bitmap("bits", words=2)}
    )
    # A plain explode would make Spark compute the keys twice, once to test them for emptiness.
    entries = keyed.withColumn("key", explode_outer("keys"))
    if meet_in:
        scoped = entries.withColumn("place", explode(array(*meet_in)))
        entries = scoped.withColumn("key", expr("key ^ xxhash64(place)"))
    return entries.selectExpr(
        "key",
        "set_id",
        "size(bits) AS popcount",
        "sketch[0] AS sketch_low",
        "sketch[1] AS sketch_high",
    )


def _sketch_differences(half: str) -> str:
    return f"bit_count(sketch_{half}_a ^ sketch_{half}_b)"


def hamming_lower_bound() -> Column:
    """Return a lower bound on the Hamming distance between the sets of two entries."""
    sketch_distance = f"{_sketch_differences('low')} + {_sketch_differences('high')}"
    return expr(f"greatest({sketch_distance}, abs(popcount_a - popcount_b))")


def candidate_join_condition(tau: float) -> Column:
    """Build the join condition: equal keys, and sizes and sketches that could still reach ``tau``.

    It runs once per pair in a bucket, so the most selective predicate is separate and comes first.
    """
    numerator, denominator = exact_threshold(tau).as_integer_ratio()
    slack = denominator - numerator
    return expr(
        f"key_a = key_b AND {_sketch_differences('low')} * {numerator} <= popcount_a * {slack}"
    ) & (
        hamming_lower_bound() * (denominator + numerator)
        <= expr(f"(popcount_a + popcount_b) * {slack}")
    )


def find_candidates_within(
    entries: DataFrame, oversized: DataFrame | None, condition: Column
) -> DataFrame:
    """Self-join ``entries`` into candidates ``set_id_a < set_id_b``, tiling ``oversized`` buckets."""
    if oversized is not None:
        entries = _assign_tiles(
            entries,
            oversized,
            oversized,
            lambda *block_ids: sort_array(array(*block_ids)),
        )
    return _join_candidates(entries, entries, condition & expr("set_id_a < set_id_b"))


def find_candidates_between(
    query_entries: DataFrame,
    query_entry_count: int,
    entries: DataFrame,
    condition: Column,
) -> DataFrame:
    """Find candidates with ``set_id_a`` from ``query_entries`` and ``set_id_b`` from ``entries``.

    A small query side is broadcast, so ``entries`` is scanned without a shuffle.
    """
    if query_entry_count <= scratch.BROADCAST_ROWS:
        return _join_candidates(query_entries, entries, condition, "broadcast")
    tiled = tile_join_sides(
        query_entries,
        find_oversized_buckets(query_entries),
        entries,
        find_oversized_buckets(entries),
    )
    return _join_candidates(*tiled, condition)


def _join_candidates(
    left: DataFrame, right: DataFrame, condition: Column, join_hint: str = "merge"
) -> DataFrame:
    # Spark cannot estimate the fan-out from exploding the keys, so force the join strategy.
    joined = (
        with_column_suffix(left, "_a")
        .hint(join_hint)
        .join(with_column_suffix(right, "_b"), condition)
    )
    return joined.select("set_id_a", "set_id_b").distinct()


def verify_candidates(
    candidates: DataFrame,
    sets_a: DataFrame,
    sets_b: DataFrame,
    tau: float,
    with_bits: bool = False,
    bulk: bool = False,
) -> DataFrame:
    """Return links for the candidate pairs whose exact similarity is at least ``tau``.

    With ``bulk``, the sets are delta-encoded for the joins, which roughly halves their size.
    """
    if bulk:
        encoded_bits = delta_encode("bits")
        sets_a, sets_b = (
            sets.withColumn("bits", encoded_bits) for sets in (sets_a, sets_b)
        )
    with_b = candidates.join(with_column_suffix(sets_b, "_b"), "set_id_b")
    with_both = with_b.join(with_column_suffix(sets_a, "_a"), "set_id_a")
    if bulk:
        with_both = with_decoded_pair_bits(with_both)
    scored = with_similarity(with_both)
    weighted = scored.withColumn("pairs", expr("copies_a * copies_b"))
    links = weighted.where(col("similarity") >= tau)
    return links if with_bits else links.drop("bits_a", "bits_b")


def sample_entries(entries: DataFrame) -> DataFrame:
    """Return the entries of a fixed fraction of the sets. Keys are computed only for that sample."""
    return entries.where(deterministic_uniform("set_id", CENSUS_SEED) < CENSUS_SHARE)


def find_oversized_buckets(entries: DataFrame) -> DataFrame | None:
    """Return ``(key, blocks)`` for the buckets that must be split, or None if there are none."""
    block_count = ceil(count("*") / (CENSUS_SHARE * SETS_PER_BLOCK)).alias("blocks")
    return scratch.lookup_table(
        sample_entries(entries).groupBy("key").agg(block_count).where("blocks > 1")
    )


def estimate_comparisons(oversized: DataFrame | None) -> float:
    """Estimate the number of pairs in the oversized buckets."""
    if oversized is None:
        return 0
    return oversized.agg(F.sum((col("blocks") * SETS_PER_BLOCK) ** 2 / 2)).first()[0]


def tile_join_sides(
    left: DataFrame,
    left_blocks: DataFrame | None,
    right: DataFrame,
    right_blocks: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Salt the keys on both sides so that each left block joins each right block exactly once."""
    if left_blocks is None and right_blocks is None:
        return left, right
    return (
        _assign_tiles(
            left, left_blocks, right_blocks, lambda own, other: array(own, other)
        ),
        _assign_tiles(
            right, right_blocks, left_blocks, lambda own, other: array(other, own)
        ),
    )


def _assign_tiles(
    entries: DataFrame,
    own_blocks: DataFrame | None,
    other_blocks: DataFrame | None,
    make_tile_id: Callable[[Column, Column], Column],
) -> DataFrame:
    """Assign each entry to a block of its bucket and replicate it per block on the other side."""
    with_counts = entries
    for name, blocks in (("own_blocks", own_blocks), ("other_blocks", other_blocks)):
        if blocks is None:
            with_counts = with_counts.withColumn(name, lit(1).cast("long"))
        else:
            with_counts = with_counts.join(
                blocks.toDF("key", name), "key", "left"
            ).fillna(1, [name])
    block_id = pmod(xxhash64("set_id"), col("own_blocks"))
    replicated = with_counts.withColumn(
        "other", explode(sequence(lit(0), col("other_blocks") - 1))
    )
    tiled = replicated.withColumn(
        "key", xxhash64("key", make_tile_id(block_id, col("other")))
    )
    return tiled.select(entries.columns)
