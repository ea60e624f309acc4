"""Algorithms on the near-duplicate graph, represented as an edge list ``(src, dst)``.

Each algorithm shrinks the graph with joins and aggregations, and solves the remainder in a single
task only after checking its edge count. Every pass is materialized to the shared scratch directory,
so losing an executor requires recomputing at most part of one pass.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from twinprint.operators.skew import salted_join
from twinprint.session import shuffle_partitions
from twinprint.sources.scratch import lookup_table, materialize, scratch_path

# Maximum number of edges in a remaining component for it to be solved in a single task.
MAX_EDGES_PER_TASK = 500_000

# Maximum number of breadth-first search (BFS) hops before processed edges are pruned.
HOPS_PER_PASS = 16


def connected_components(
    edges: DataFrame, by: Sequence[str] = (), task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(*by, node, component)`` for each node in ``edges``, labeled with a member's id.

    Each pass maps every node to the neighbor with the smallest hash, which merges a constant
    fraction of the nodes regardless of path length (randomized contraction: Bögeholz, Brand and
    Todor, ICDE 2020). ``by`` lists the grouping columns that identify independent graphs.
    """
    edges = materialize(edges.select(*by, "src", "dst"))
    mappings = []
    while not mappings or edges.count() > task_edges:
        mappings.append(
            materialize(_find_min_hash_neighbors(edges, by, seed=len(mappings)))
        )
        edges = materialize(_contract_edges(edges, mappings[-1], by))

    def label_components(key: tuple, remaining_edges: pd.DataFrame) -> pd.DataFrame:
        return _union_find(remaining_edges).assign(**dict(zip(by, key, strict=True)))

    schema = mappings[0].withColumnRenamed("target", "component").schema
    labels = edges.groupBy(*by).applyInPandas(label_components, schema)
    for mapping in reversed(mappings):
        target_labels = labels.withColumnRenamed("node", "target")
        joined = salted_join(mapping, target_labels, [*by, "target"], "node", "left")
        component = coalesce("component", "target").alias("component")
        labels = materialize(joined.select(*by, "node", component))
    return labels


def _find_min_hash_neighbors(
    edges: DataFrame, by: Sequence[str], seed: int
) -> DataFrame:
    candidates = edges.selectExpr(
        *by,
        f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst) AS offer",
        "explode(array(src, dst)) AS node",
    )
    target = expr(f"min_by(offer, xxhash64({seed}, offer)) AS target")
    return candidates.groupBy(*by, "node").agg(target)


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, by: Sequence[str]
) -> DataFrame:
    remapped = edges
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        targets = mapping.withColumnsRenamed(
            {"node": endpoint, "target": f"new_{endpoint}"}
        )
        degrees = edges.groupBy(*by, endpoint).count()
        remapped = salted_join(
            remapped, targets, [*by, endpoint], other_endpoint, sizes=degrees
        )
    endpoints = "new_src, new_dst"
    normalized = remapped.selectExpr(
        *by, f"least({endpoints}) AS src", f"greatest({endpoints}) AS dst"
    )
    return normalized.where("src != dst").distinct()


def _union_find(edges: pd.DataFrame) -> pd.DataFrame:
    parent = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in zip(edges["src"], edges["dst"], strict=True):
        parent[find_root(src)] = find_root(dst)
    return pd.DataFrame(
        [(node, find_root(node)) for node in parent], columns=["node", "component"]
    )


def hops_from_root(edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK) -> DataFrame:
    """Return ``(node, hops)``, the shortest-path distance from each non-root node to its root.

    ``edges`` must include a ``component`` column holding the id of the component's root node.
    """
    forward = edges.select("component", "src", "dst")
    directed = forward.union(edges.select("component", "dst", "src")).where(
        "dst != component"
    )
    frontier = directed.withColumn("hops", expr("if(src = component, 1, NULL)"))
    return _solve_by_component(
        frontier, _advance_bfs, _solve_bfs_locally, "node long, hops int", task_edges
    )


def _advance_bfs(edges: DataFrame, passes_done: int) -> tuple[DataFrame, DataFrame]:
    """Run one BFS pass and return the visited nodes and the remaining edges.

    All edges point to unvisited nodes, and those leaving the frontier have ``hops`` set. A hop only
    reads the edges whereas a pass rewrites them, so later passes take more hops.
    """
    visited = frontier = materialize(
        edges.dropna(subset=["hops"])["dst", "hops"].distinct()
    )
    base_edges = edges.drop("hops")
    next_hop_exprs = ("dst AS src", "hops + 1 AS hops")
    for _ in range(1, min(2**passes_done, HOPS_PER_PASS)):
        neighbors = base_edges.join(frontier.selectExpr(*next_hop_exprs), "src")[
            "dst", "hops"
        ].distinct()
        frontier = materialize(neighbors.join(visited, "dst", "left_anti"))
        visited = visited.union(frontier)
    remaining = base_edges.join(visited, "dst", "left_anti").join(
        frontier.selectExpr(*next_hop_exprs), "src", "left"
    )
    return visited.withColumnRenamed("dst", "node"), remaining


def _solve_bfs_locally(edges: pd.DataFrame) -> pd.DataFrame:
    neighbors = defaultdict(list)
    for src, dst in zip(edges["src"], edges["dst"], strict=True):
        neighbors[src].append(dst)
    frontier = edges.dropna(subset="hops")
    hops = dict(zip(frontier["dst"], frontier["hops"].astype(int), strict=True))
    queue = list(hops)
    for node in queue:
        for neighbor in neighbors[node]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return pd.DataFrame(hops.items(), columns=["node", "hops"])


def find_followers(edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK) -> DataFrame:
    """Return ``(node)`` for each node with an earlier neighbor that is not itself a follower.

    The other nodes form the greedy independent set. Nodes are ordered by priority descending, then
    by id. ``edges`` must point from the earlier to the later node and include ``src_priority`` and
    ``component``.
    """
    directed = edges.select("component", "src", "dst", "src_priority")
    return _solve_by_component(
        directed, _advance_followers, _solve_followers_locally, "node long", task_edges
    )


def _advance_followers(
    edges: DataFrame, passes_done: int
) -> tuple[DataFrame, DataFrame]:
    """Return the followers of leaders (nodes with no incoming edge) and the remaining edges."""
    leader_edges = edges.join(
        edges.selectExpr("dst AS src").distinct(), "src", "left_anti"
    )
    followers = materialize(leader_edges.selectExpr("dst AS node").distinct())
    for endpoint in ("src", "dst"):
        edges = edges.join(followers.toDF(endpoint), endpoint, "left_anti")
    return followers, edges


def _solve_followers_locally(edges: pd.DataFrame) -> pd.DataFrame:
    sorted_edges = edges.sort_values(["src_priority", "src"], ascending=[False, True])
    followers = set()
    for src, dst in zip(sorted_edges["src"], sorted_edges["dst"], strict=True):
        if src not in followers:
            followers.add(dst)
    return pd.DataFrame({"node": list(followers)})


def _solve_by_component(
    edges: DataFrame,
    run_pass: Callable[[DataFrame, int], tuple[DataFrame, DataFrame]],
    solve_locally: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    task_edges: int,
) -> DataFrame:
    """Run a graph algorithm independently on each connected component.

    ``solve_locally`` processes batches of components that each fit in one task. For larger
    components, ``run_pass`` returns the nodes it resolved and the edges left for the next pass.
    """
    spark = edges.sparkSession
    results_path = scratch_path(spark, "settled")
    num_partitions = shuffle_partitions(spark)

    def solve_in_buckets(component_edges: DataFrame, edge_count: int) -> DataFrame:
        num_buckets = max(
            4 * num_partitions, math.ceil(edge_count / MAX_EDGES_PER_TASK)
        )
        bucketed = component_edges.withColumn(
            "pack", pmod(xxhash64("component"), lit(num_buckets))
        )
        return (
            bucketed.repartition(num_partitions, "pack")
            .groupBy("pack")
            .applyInPandas(solve_locally, schema)
        )

    for passes_done in count():
        edges = materialize(edges)
        sizes = edges.groupBy("component").count()
        max_size, edge_count = (
            sizes.agg(F.max("count"), F.sum("count")).fillna(0).first()
        )
        if max_size <= task_edges:
            final_results = solve_in_buckets(edges, edge_count)
            return (
                final_results.unionByName(spark.read.parquet(results_path))
                if passes_done
                else final_results
            )
        oversized = lookup_table(
            sizes.where(col("count") > task_edges).select("component")
        )
        local_results = solve_in_buckets(
            edges.join(oversized, "component", "left_anti"), edge_count
        )
        resolved_nodes, edges = run_pass(
            edges.join(oversized, "component", "left_semi"), passes_done
        )
        local_results.unionByName(resolved_nodes).write.mode("append").parquet(
            results_path
        )
