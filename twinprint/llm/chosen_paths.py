"""Chosen Path trees over MinHash signatures (Christiani, Pagh and Sivertsen, ICDE 2018).

A node is a bucket of sets. It splits by sampling a few signature positions and assigning each
member to the child keyed by its MinHash tokens at those positions. Similar sets tend to share a
child while others separate quickly, so nodes shrink until they can be compared exhaustively. One
tree finds a given similar pair only with some probability, so many independent trees are built.

Each level, across all trees, is stored as one table of ``(node, id)`` rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from twinprint.errors import InputError
from twinprint.llm.words import Runs, weighted_chunk_bounds, concat_ranges
from twinprint.operators.skew import salted_join
from twinprint.settings import SEED
from twinprint.sources.scratch import materialize

# Number of two-byte MinHash tokens per signature.
TOKENS = 128

# Number of child nodes that each member of a large node is assigned to.
FANOUT = 2

# Probability of missing a pair at the threshold because too few signature tokens match.
SIGNATURE_MISS = 1e-6

# Target number of tile members that a task compares per chunk.
MEMBERS_PER_STEP = 4096

# A block's sets are hashed to bit indices (``seat``), and candidates are flagged in a bitmask
# stored in these columns. Any number of candidates for a block pair therefore fits in one short
# row, and duplicates are merged before the shuffle.
MEMBER_MASK_COLUMNS = [f"seats_{word}" for word in range(4)]
MEMBER_MASK_BITS = 64 * len(MEMBER_MASK_COLUMNS)


@dataclass(frozen=True)
class ChosenPaths:
    """A Chosen Path forest for finding pairs with a Jaccard similarity of at least ``percent``.

    Attributes:
        recall: minimum probability of finding a pair exactly at the threshold, even if its nodes
            stay large down to the last level. Recall is much higher for all other pairs.
        leaf_size: maximum number of members outside a node's largest known component for the node
            to count as a leaf.
        levels: maximum depth. Nodes still large at this level are compared exhaustively, in tiles.
    """

    percent: int = 80
    recall: float = 0.999
    leaf_size: int = 256
    levels: int = 3
    seed: int = SEED

    def __post_init__(self):
        if not (
            50 <= self.percent <= 100 and 0 < self.recall < 1 - 10 * SIGNATURE_MISS
        ):
            raise InputError(
                "The similarity must be 50 to 100%, and the recall below 0.99999"
            )

    @property
    def tokens_per_step(self) -> int:
        """Tokens per split, chosen so that a pair at the threshold collides about half the time."""
        return min(
            8, round(math.log(1 / FANOUT) / math.log(min(self.percent, 99) / 100))
        )

    @cached_property
    def min_agreeing(self) -> int:
        """Minimum number of matching signature tokens for a pair's full sets to be compared."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds), SIGNATURE_MISS, "right")
        )

    @cached_property
    def trees(self) -> int:
        """Minimum number of trees to reach the target recall, given that they share a signature."""
        p_survival = p_step = (np.arange(TOKENS + 1) / TOKENS) ** self.tokens_per_step
        for _ in range(1, self.levels):
            p_survival = p_step * (1 - (1 - p_survival) ** FANOUT)
        max_miss = 1 - self.recall - SIGNATURE_MISS
        return next(
            n
            for n in count(1)
            if self._agreement_odds @ (1 - p_survival) ** n <= max_miss
        )

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """Binomial distribution of the number of matching tokens for a pair at the threshold."""
        p, n = self.percent / 100, TOKENS
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def signatures(self, sets: Runs) -> pa.Array:
        """Compute a MinHash signature, 16 bits per permutation, for each set of 64-bit hashes."""
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=TOKENS, dtype=np.uint32
        )
        elements = sets.values.astype(np.uint32) | 1
        min_hashes = [
            sets.reduce(np.minimum, elements * m, np.uint32) for m in multipliers | 1
        ]
        tokens = (np.stack(min_hashes, axis=1) >> 1).astype("<u2")
        return pa.array([row.tobytes() for row in tokens], pa.binary())


def with_root_nodes(search: ChosenPaths, sets: DataFrame) -> DataFrame:
    """Assign each set to a first-level ``node`` in every tree."""
    return _assign_child_nodes(
        search, sets.withColumn("node", lit(search.seed)), search.trees
    )


def _assign_child_nodes(
    search: ChosenPaths, members: DataFrame, fanout: int
) -> DataFrame:
    def sample_token(index: int) -> Column:
        position = pmod(xxhash64("node", "way", lit(index)), lit(TOKENS)).cast("int")
        return substring("signature", 2 * position + 1, 2)

    child = xxhash64("node", "way", *map(sample_token, range(search.tokens_per_step)))
    exploded = members.withColumn("way", explode(sequence(lit(1), lit(fanout))))
    return exploded.withColumn("node", child).drop("way", "signature")


def candidates(search: ChosenPaths, members: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``(id, block, other)`` for sets that may be similar to a set in block ``other``.

    Args:
        members: first-level ``(node, id)`` assignments.
        points: ``(id, label, block, n_shingles, signature)``. Sets with the same ``label`` are
            known to be connected, and sets in the same ``block`` have already been compared.
    """
    leaves = []
    bit_index = pmod(xxhash64("block", "id"), lit(MEMBER_MASK_BITS))
    points = points.withColumn("seat", bit_index.cast("int"))
    for level in range(1, search.levels + 1):
        nodes = materialize(
            _find_unresolved_nodes(
                search, members.join(points["id", "label"], "id"), level
            )
        )
        assigned = salted_join(members, nodes, "node", "id", sizes=nodes)
        leaves.append(assigned.where("leaf"))
        if nodes.where("NOT leaf").isEmpty():
            break
        to_split = assigned.where("NOT leaf")["node", "id"].join(
            points["id", "signature"], "id"
        )
        members = materialize(_assign_child_nodes(search, to_split, FANOUT))
    tiles = _build_tiles(
        search, reduce(DataFrame.unionByName, leaves).join(points, "id")
    )
    schema = ", ".join(
        f"{name} long" for name in ("block", "other", *MEMBER_MASK_COLUMNS)
    )
    by_block_pair = tiles.mapInArrow(partial(_compare_tiles, search), schema).groupBy(
        "block", "other"
    )
    masks = by_block_pair.agg(array(*map(bit_or, MEMBER_MASK_COLUMNS)).alias("seats"))
    joined = masks.join(points["id", "block", "seat"], "block")
    return joined.where("getbit(seats[seat >> 6], seat % 64) = 1").select(
        "id", "block", "other"
    )


def _find_unresolved_nodes(
    search: ChosenPaths, members: DataFrame, level: int
) -> DataFrame:
    """Return nodes whose members are not all connected yet, deduplicating identical leaves."""
    components = members.groupBy("node", "label").agg(
        F.count("*").alias("size"), bit_xor(xxhash64("id")).alias("checksum")
    )
    nodes = components.groupBy("node").agg(
        F.sum("size").alias("count"),
        F.max("size").alias("insiders"),
        max_by("label", struct("size", "label")).alias("main_label"),
        bit_xor("checksum").alias("checksum"),
    )
    is_leaf = (expr("count - insiders") <= search.leaf_size) | lit(
        level == search.levels
    )
    unresolved = nodes.where("insiders < count").withColumn("leaf", is_leaf)
    keyed = unresolved.withColumn("checksum", expr("if(leaf, checksum, node)"))
    return keyed.dropDuplicates(["checksum", "count", "main_label"]).drop("checksum")


def _build_tiles(search: ChosenPaths, members: DataFrame) -> DataFrame:
    """Split each leaf into bounded-size tiles that cover all of its cross-component pairs.

    The largest component and the remaining members are hash-partitioned separately, and each tile
    pairs two partitions. Partitions of the largest component are never paired with each other, so
    a huge component with only a few other members takes linear work.
    """
    n_other_parts = ceil(expr("count - insiders") / search.leaf_size)
    n_main_parts = ceil(col("insiders") / search.leaf_size)
    in_main = col("label") == col("main_label")
    member_hash = xxhash64("node", "id")
    part = when(in_main, n_other_parts + pmod(member_hash, n_main_parts)).otherwise(
        pmod(member_hash, n_other_parts)
    )
    partners = sequence(
        lit(0), when(in_main, n_other_parts).otherwise(n_other_parts + n_main_parts) - 1
    )
    paired = members.withColumn("part", part).withColumn("partner", explode(partners))
    member = struct("seat", "label", "block", "n_shingles", "signature")
    return (
        paired.where("part != partner")
        .groupBy("node", least("part", "partner"), greatest("part", "partner"))
        .agg(collect_list(member).alias("members"))
        .select("members")
    )


def _compare_tiles(
    search: ChosenPaths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch["members"]
        tile_sizes = tiles.value_lengths().to_numpy().astype(np.int64)
        for start, end in weighted_chunk_bounds(tile_sizes, MEMBERS_PER_STEP):
            yield _compare(search, tiles[start:end].flatten(), tile_sizes[start:end])


def _compare(
    search: ChosenPaths, members: pa.StructArray, tile_sizes: np.ndarray
) -> pa.RecordBatch:
    """Compare all pairs in each tile, one offset at a time, and return the candidate bitmasks."""
    *numeric_columns, signatures = members.flatten()
    bit_indices, labels, blocks, set_sizes = (
        column.to_numpy() for column in numeric_columns
    )
    tokens = np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(-1, TOKENS)
    block_ids, block_idx = np.unique(blocks, return_inverse=True)
    is_candidate = np.zeros((len(bit_indices), len(block_ids)), bool)
    n_following = np.repeat(tile_sizes, tile_sizes) - concat_ranges(1, tile_sizes)
    for offset in range(1, tile_sizes.max()):
        a = np.flatnonzero(n_following >= offset)
        a = a[(labels[a] != labels[a + offset]) & (blocks[a] != blocks[a + offset])]
        pair_sizes = set_sizes[a], set_sizes[a + offset]
        a = a[100 * np.minimum(*pair_sizes) >= search.percent * np.maximum(*pair_sizes)]
        a = a[
            (tokens[a] == tokens[a + offset]).sum(axis=1, dtype=np.uint8)
            >= search.min_agreeing
        ]
        is_candidate[a, block_idx[a + offset]] = is_candidate[
            a + offset, block_idx[a]
        ] = True
    member, other = np.divmod(np.flatnonzero(is_candidate), len(block_ids))
    pairs, pair_idx = np.unique(
        block_idx[member] * len(block_ids) + other, return_inverse=True
    )
    masks = np.zeros((len(pairs), MEMBER_MASK_BITS), bool)
    masks[pair_idx, bit_indices[member]] = True
    words = np.packbits(masks, axis=1, bitorder="little").view("<i8")
    columns = (
        block_ids[pairs // len(block_ids)],
        block_ids[pairs % len(block_ids)],
        *words.T,
    )
    return pa.record_batch(list(columns), ["block", "other", *MEMBER_MASK_COLUMNS])
