"""Skew handling for crowds: thousands of distinct sets that are near-duplicates of one hub set.

Members of a crowd collide in many buckets, so a naive search would find each of their many pairs
a dozen times. Instead, members are linked to the hub in linear time and then excluded from
matching each other in the bucket join. Clustering needs only these hub links. Jobs that need
every link compare crowd members in a separate pass, once per pair, and graph traversals request
only the few links that affect their result.
"""

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from twinprint.functions.vectorized import SetBatch
from twinprint.operators import buckets
from twinprint.operators.collection import filter_by_keys, with_column_suffix
from twinprint.operators.minhash import Banding
from twinprint.operators.pairs import top_n_per_group
from twinprint.operators.parcels import PackedJoin
from twinprint.operators.skew import salted_join
from twinprint.session import shuffle_partitions
from twinprint.sources.scratch import lookup_table, materialize

# Number of sets sampled per bucket; the most central one becomes the hub.
HUB_CANDIDATES = 64

# Number of sets compared against a block in one NumPy operation.
SETS_PER_STEP = 64


def find_hubs(entries: DataFrame, oversized: DataFrame, tau: float) -> DataFrame | None:
    """Return ``(key, hub)`` for oversized buckets containing a crowd, or None if there are none."""
    sampled = top_n_per_group(
        buckets.sample_entries(entries),
        HUB_CANDIDATES,
        [xxhash64("set_id")],
        by=["key"],
    )
    candidates = materialize(sampled.join(oversized, "key"))
    scored = (
        with_column_suffix(candidates, "_a")
        .join(
            with_column_suffix(candidates, "_b"),
            expr("key_a = key_b AND set_id_a != set_id_b"),
        )
        .groupBy("key_a", "set_id_a", "rank_a", "blocks_a")
        .agg(
            F.sum(buckets.hamming_lower_bound()).alias("remoteness"),
            avg(buckets.candidate_join_condition(tau).cast("int")).alias("near_share"),
        )
    )
    medoids = top_n_per_group(scored, 1, ["remoteness", "rank_a"], by=["key_a"])
    hubs = medoids.where("near_share * blocks_a > 1")
    return lookup_table(hubs.selectExpr("key_a AS key", "set_id_a AS hub"))


class Crowds:
    """Groups of near-duplicate sets around hubs. No choice of hubs drops or duplicates a link.

    ``members`` holds the ``set_id`` and ``crowd`` of each set assigned to a crowd.

    Args:
        sets: the distinct sets to search.
        entries: the bucket entries of these sets.
        hubs: ``(key, hub)``, as returned by ``find_hubs``.
        tau: the similarity threshold.
        banding: if given, sets within a crowd must share an LSH band to be linked.
    """

    def __init__(
        self,
        sets: DataFrame,
        entries: DataFrame,
        hubs: DataFrame,
        tau: float,
        banding: Banding | None = None,
    ):
        self._rule = banding
        self._sets = sets
        self._hubs = hubs
        self._tau = tau
        self._hub_entries = materialize(entries.join(hubs, "key"))
        candidates = self._hub_entries.selectExpr(
            "hub AS set_id_a", "set_id AS set_id_b"
        ).distinct()
        # Hubs are hot keys. Materialize the lookups so Spark can broadcast or split skewed joins.
        hub_sets = materialize(filter_by_keys(sets, hubs.selectExpr("hub AS set_id")))
        hub_links = materialize(
            buckets.verify_candidates(candidates, hub_sets, sets, tau)[
                "set_id_a", "set_id_b"
            ]
        )
        # Assign each set to its matching hub with the most matches, to avoid fragmenting crowds.
        with_counts = hub_links.join(
            materialize(hub_links.groupBy("set_id_a").count()), "set_id_a"
        )
        assignments = with_counts.groupBy("set_id_b").agg(
            F.max(struct("count", "set_id_a"))["set_id_a"]
        )
        self.members = materialize(assignments.toDF("set_id", "crowd"))

    def under(self, banding: Banding | None) -> "Crowds":
        """Return a copy that uses a different banding for links within crowds."""
        clone = copy.copy(self)
        clone._rule = banding
        return clone

    def ties(self) -> DataFrame:
        """Return the verified link from each member to its hub as ``(set_id_a, set_id_b)``."""
        return self.members.where("set_id != crowd").toDF("set_id_a", "set_id_b")

    def candidates_across(
        self, packed_join: PackedJoin, oversized: DataFrame
    ) -> DataFrame:
        """Return candidate pairs ``set_id_a < set_id_b`` whose sets are not in the same crowd."""
        join_condition = expr("crowd_a != crowd_b") & buckets.candidate_join_condition(
            self._tau
        )
        non_hub_pairs = packed_join.within(
            self._with_crowd(self._sets), oversized, skipped=self._hubs
        )

        # In a hub's bucket, only the few sets outside the hub's crowd are used as queries.
        hub_crowds = filter_by_keys(
            self.members.toDF("hub", "host_crowd"), self._hubs.select("hub")
        )
        hub_entries = materialize(
            self._with_crowd(self._hub_entries.join(materialize(hub_crowds), "hub"))
        )
        non_members = hub_entries.where("crowd != host_crowd")
        hub_pairs = buckets.find_candidates_between(
            non_members, non_members.count(), hub_entries, join_condition
        )
        ordered = hub_pairs.select(
            least(*hub_pairs.columns), greatest(*hub_pairs.columns)
        )
        return non_hub_pairs.union(ordered).distinct()

    def links_within(self, with_bits: bool) -> DataFrame:
        """Return the links within each crowd. Each task compares two blocks at a time in NumPy."""
        block_counts = materialize(_block_counts(self.members))
        tile_keys = ["crowd", "low", "high"]
        tiled = (
            self._sets.join(
                salted_join(self.members, block_counts, "crowd", "set_id"), "set_id"
            )
            .withColumn("block", expr("pmod(xxhash64(set_id), blocks)"))
            .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            # Set the partition count explicitly, or Spark would size tasks by their small input.
            .repartition(shuffle_partitions(block_counts.sparkSession), *tile_keys)
        )
        endpoints = self._sets if with_bits else self._sets.drop("bits")
        types = dict(
            with_column_suffix(endpoints, "_a").dtypes
            + with_column_suffix(endpoints, "_b").dtypes,
            similarity="double",
        )
        columns = endpoints.columns
        tau = self._tau
        banding = self._rule

        def compare_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sets = pa.Table.from_batches(batches).sort_by("set_id")
            for rows_a, rows_b, similarity in _iter_similar_pairs(sets, tau, banding):
                values = [
                    sets[name].take(rows)
                    for rows in (rows_a, rows_b)
                    for name in columns
                ]
                yield from pa.table([*values, similarity], list(types)).to_batches()

        schema = ", ".join(f"`{name}` {type_name}" for name, type_name in types.items())
        links = tiled.groupBy(tile_keys).applyInArrow(compare_blocks, schema)
        return links.withColumn("pairs", expr("copies_a * copies_b"))

    def first_partners(
        self, sources: DataFrame, targets: DataFrame, count: int
    ) -> DataFrame:
        """Return each target's top neighbors in its crowd: ``(src, dst, src_priority, similarity)``.

        Keeps up to ``count`` sources by highest ``priority``, then lowest id, excluding self-links.
        Both inputs must have ``set_id`` and ``crowd``. Each task prunes its other links locally.
        """
        sides = {"row": materialize(sources), "column": materialize(targets)}
        row_blocks, column_blocks = (
            _block_counts(sides[name]).toDF("crowd", f"{name}s") for name in sides
        )
        grid = materialize(row_blocks.join(column_blocks, "crowd"))
        tile_keys = ["crowd", *sides]
        tau = self._tau

        def group_by_tile(side: str, other_side: str) -> GroupedData:
            return (
                salted_join(sides[side], grid, "crowd", "set_id")
                .join(self._sets["set_id", "bits"], "set_id")
                .withColumn(side, pmod(xxhash64("set_id"), f"{side}s"))
                .withColumn(
                    other_side, explode(sequence(lit(0), col(f"{other_side}s") - 1))
                )
                # Re-alias the columns to avoid ambiguous references between the two sides.
                .select(
                    [
                        col(name).alias(name)
                        for name in (*sides[side].columns, "bits", *sides)
                    ]
                )
                .repartition(shuffle_partitions(grid.sparkSession), *tile_keys)
                .groupBy(tile_keys)
            )

        neighbors = (
            group_by_tile("row", "column")
            .cogroup(group_by_tile("column", "row"))
            .applyInArrow(
                lambda left, right: _top_priority_neighbors(left, right, tau, count),
                "src long, dst long, src_priority long, similarity double",
            )
        )
        return top_n_per_group(
            neighbors, count, [desc("src_priority"), "src"], by=["dst"]
        ).drop("rank")

    def _with_crowd(self, df: DataFrame) -> DataFrame:
        """Add each set's ``crowd``, defaulting to ``set_id`` for sets not in any crowd."""
        joined = df.join(self.members, "set_id", "left")
        return joined.withColumn("crowd", coalesce("crowd", "set_id"))


def _block_counts(members: DataFrame) -> DataFrame:
    num_blocks = ceil(F.count("*") / buckets.SETS_PER_BLOCK)
    return members.groupBy("crowd").agg(num_blocks.alias("blocks"))


def _top_priority_neighbors(
    sources: pa.Table, targets: pa.Table, tau: float, count: int
) -> pa.Table:
    sources = sources.sort_by([("priority", "descending"), ("set_id", "ascending")])
    source_sets = SetBatch.from_arrow(sources["bits"])
    target_sets = SetBatch.from_arrow(targets["bits"])
    similarity = target_sets.similarities(source_sets)
    is_neighbor = similarity >= tau
    is_neighbor &= targets["set_id"].to_numpy()[:, None] != sources["set_id"].to_numpy()
    target_rows, source_rows = np.nonzero(
        is_neighbor & (is_neighbor.cumsum(axis=1, dtype=np.int32) <= count)
    )
    return pa.table(
        {
            "src": sources["set_id"].take(source_rows),
            "dst": targets["set_id"].take(target_rows),
            "src_priority": sources["priority"].take(source_rows),
            "similarity": similarity[target_rows, source_rows],
        }
    )


def _iter_similar_pairs(
    tile: pa.Table, tau: float, banding: Banding | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (lower row index, higher row index, similarity) for matches between a tile's blocks."""
    sets = SetBatch.from_arrow(tile["bits"])
    block_ids = tile["block"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(block_ids == tile[side].to_numpy()) for side in ("low", "high")
    )
    band_keys = banding and banding.key_matrix(sets)
    for start in range(0, len(low_rows), SETS_PER_STEP):
        rows = low_rows[start : start + SETS_PER_STEP]
        similarity = sets.take(rows).similarities(sets.take(high_rows))
        pair_mask = (block_ids[rows, None] != block_ids[high_rows]) | (
            rows[:, None] < high_rows
        )
        if banding:
            pair_mask &= np.logical_or.reduce(
                [band[rows, None] == band[high_rows] for band in band_keys.T]
            )
        a, b = np.nonzero(pair_mask & (similarity >= tau))
        yield np.minimum(rows[a], high_rows[b]), np.maximum(
            rows[a], high_rows[b]
        ), similarity[a, b]
