"""Nearest-neighbor search within a molecule library or for external queries."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    sort_array,
    struct,
)

from twinprint.functions.vectorized import SetBatch
from twinprint.operators.collection import (
    Collection,
    filter_by_keys,
    expand_to_members,
    with_column_suffix,
)
from twinprint.operators.minhash import Banding, MinHashModel
from twinprint.operators.pairs import (
    symmetrize_links,
    first_members,
    top_n_per_group,
    replica_count,
)
from twinprint.sources.scratch import materialize

# Approximate neighbor searches go well below the replica threshold, so they need more hashes.
# The miss probability applies to pairs exactly at the similarity floor and drops sharply above it.
NEIGHBOR_TABLES = 160
NEIGHBOR_MISS_CHANCE = 0.005

# A brute-force scan compares a block of queries with a block of molecules in one NumPy operation.
QUERIES_PER_BLOCK = 1_000
MOLECULES_PER_BLOCK = 10_000


def neighbor_banding(spark: SparkSession, floor: float) -> Banding:
    """Return MinHash bands for neighbors with similarity >= ``floor`` (40 bands of 4 at 0.6)."""
    model = MinHashModel.fit(spark, NEIGHBOR_TABLES)
    return Banding.widest(model, floor, NEIGHBOR_MISS_CHANCE)


def nearest_replicas(collection: Collection, links: DataFrame) -> DataFrame:
    """Return ``(id, replicas, nearest_id, similarity)`` per molecule, breaking ties by lowest id."""
    # Reduce ties with a hash aggregate first to shrink the input to the sort aggregate below.
    per_similarity = (
        symmetrize_links(links)
        .groupBy("set_id", "similarity")
        .agg(
            replica_count().alias("replicas"),
            F.min("other_set_id").alias("other_set_id"),
        )
    )
    sort_key = struct(-col("similarity"), "other_set_id", "similarity")
    per_set = per_similarity.groupBy("set_id").agg(
        F.sum("replicas").alias("replicas"), F.min(sort_key).alias("nearest")
    )
    duplicates = collection.members.where("id != set_id")
    second_ids = duplicates.groupBy("set_id").agg(F.min("id").alias("second_id"))
    sets = collection.sets.join(per_set, "set_id", "left").join(
        second_ids, "set_id", "left"
    )
    return expand_to_members(sets, collection.members).selectExpr(
        "id",
        "coalesce(replicas, 0) AS replicas",
        "if(nearest.other_set_id = id, second_id, nearest.other_set_id) AS nearest_id",
        "nearest.similarity AS similarity",
    )


def neighbor_lists(collection: Collection, links: DataFrame, count: int) -> DataFrame:
    """Return ``(id, neighbor_id, similarity)`` for each molecule's top ``count`` linked neighbors.

    Exact duplicates share one list with an extra entry, so each molecule can exclude itself.
    """
    member_ids = first_members(collection, count + 1).selectExpr(
        "set_id AS other_set_id", "id"
    )
    candidates = symmetrize_links(links).join(member_ids, "other_set_id")
    top_matches = top_n_per_group(
        candidates, count + 1, [desc("similarity"), "id"], by=["set_id"]
    )
    entry = struct("rank", col("id").alias("neighbor_id"), "similarity")
    per_set = top_matches.groupBy("set_id", "copies").agg(
        sort_array(collect_list(entry)).alias("best")
    )
    without_self = F.filter(
        "best", lambda neighbor: neighbor["neighbor_id"] != col("id")
    )
    neighbors = expand_to_members(per_set, collection.members).select(
        "id", inline(F.slice(without_self, 1, count))
    )
    return neighbors.drop("rank")


def _with_first_members(links: DataFrame, library: Collection, count: int) -> DataFrame:
    """Join each link to the first ``count`` members of its library set."""
    links = materialize(links)
    members = first_members(library, count, of=links.selectExpr("set_id_b AS set_id"))
    return links.join(with_column_suffix(members.drop("copies"), "_b"), "set_id_b")


def _rank_matches_per_query(
    matches: DataFrame, queries: Collection, count: int
) -> DataFrame:
    top_matches = top_n_per_group(
        matches, count, [desc("similarity"), "id_b"], by=["set_id_a"]
    )
    return expand_to_members(top_matches, queries.members, "_a").select(
        "id_a", "rank", "id_b", "similarity"
    )


def top_matches_per_query(
    links: DataFrame, queries: Collection, library: Collection, count: int
) -> DataFrame:
    """Return ``(id_a, rank, id_b, similarity)`` for each query's top ``count`` linked molecules."""
    return _rank_matches_per_query(
        _with_first_members(links, library, count), queries, count
    )


def screen(links: DataFrame, queries: Collection, library: Collection) -> DataFrame:
    """Summarize each query's library matches as ``(id, matches, best_id, similarity)``.

    A query's ``own_id`` identifies its previous version in the library, which is excluded.
    """
    candidates = _with_first_members(links, library, 2)
    previous_sets = library.members.selectExpr("id AS own_id", "set_id AS own_set_id")
    previous_sets = materialize(
        filter_by_keys(previous_sets, queries.members.select("own_id"))
    )
    query_members = queries.members.join(previous_sets, "own_id", "left")
    match_stats = (
        expand_to_members(candidates, query_members, "_a")
        .groupBy(col("id_a").alias("id"))
        .agg(
            expr(
                "sum(copies_b - int(set_id_b <=> own_set_id_a)) FILTER (WHERE member_rank_b = 1)"
            ).alias("matches"),
            expr(
                "min(struct(-similarity, id_b, similarity)) FILTER (WHERE NOT id_b <=> own_id_a)"
            ).alias("best"),
        )
    )
    return queries.members.join(match_stats, "id", "left").selectExpr(
        "id",
        "coalesce(matches, 0) AS matches",
        "best.id_b AS best_id",
        "best.similarity",
    )


def closest_molecules(
    queries: Collection, molecules: DataFrame, count: int
) -> DataFrame:
    """Return ``(id_a, rank, id_b, similarity)`` for each query's ``count`` most similar molecules.

    Any molecule sharing a bit with the query is a candidate. With no threshold to prune on, all
    molecules are scanned and each task emits only its local top matches. A single query block is
    broadcast; multiple blocks are cogrouped with molecule blocks in a shuffle.
    """
    query_df = queries.sets["set_id", "copies", "bits"]
    library_df = molecules["id", "bits"]
    num_query_blocks = math.ceil(query_df.count() / QUERIES_PER_BLOCK)
    schema = "set_id_a long, copies_a long, id_b long, similarity double"
    if num_query_blocks <= 1:
        broadcast_queries = query_df.sparkSession.sparkContext.broadcast(
            query_df.toArrow()
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _top_matches_in_block(
                    broadcast_queries.value, batch, count
                ).to_batches()

        return _rank_matches_per_query(
            library_df.mapInArrow(scan_partition, schema), queries, count
        )

    library_df = materialize(library_df)
    block_counts = {
        "row": num_query_blocks,
        "column": library_df.count() // MOLECULES_PER_BLOCK + 1,
    }

    def group_by_tile(
        df: DataFrame, key: str, axis: str, other_axis: str
    ) -> GroupedData:
        block_expr = f"int(pmod(xxhash64({key}), {block_counts[axis]})) AS `{axis}`"
        replicate_expr = (
            f"explode(sequence(0, {block_counts[other_axis] - 1})) AS `{other_axis}`"
        )
        return df.selectExpr("*", block_expr, replicate_expr).groupBy(*block_counts)

    tiles = group_by_tile(query_df, "set_id", "row", "column").cogroup(
        group_by_tile(library_df, "id", "column", "row")
    )
    matches = tiles.applyInArrow(
        lambda left, right: _top_matches_in_block(left, right, count), schema
    )
    return _rank_matches_per_query(matches, queries, count)


def _top_matches_in_block(
    queries: pa.Table, molecules: pa.Table | pa.RecordBatch, count: int
) -> pa.Table:
    """Return each query's top ``count`` matches in the block, including ties at the cutoff."""
    query_sets = SetBatch.from_arrow(queries["bits"])
    library_sets = SetBatch.from_arrow(molecules["bits"])
    similarity = query_sets.similarities(library_sets)
    match_mask = similarity > 0
    if len(molecules) > count:
        match_mask &= similarity >= np.partition(similarity, -count)[:, [-count]]
    query_indices, molecule_indices = np.nonzero(match_mask)
    return pa.table(
        {
            "set_id_a": queries["set_id"].take(query_indices),
            "copies_a": queries["copies"].take(query_indices),
            "id_b": molecules["id"].take(molecule_indices),
            "similarity": similarity[match_mask],
        }
    )
