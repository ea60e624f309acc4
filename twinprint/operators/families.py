"""Near-duplicate clustering: connected components, cluster metrics and leader selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, struct

from twinprint.functions.bitsets import with_similarity
from twinprint.functions.counting import unordered_pair_count, safe_divide
from twinprint.functions.vectorized import (
    with_encoded_bits,
    with_decoded_bits,
    with_decoded_pair_bits,
)
from twinprint.operators.collection import Collection, with_column_suffix
from twinprint.operators.graphs import (
    connected_components,
    find_followers,
    hops_from_root,
)
from twinprint.operators.pairs import symmetrize_links, replica_count
from twinprint.operators.search import Links, find_links, spanning_edges
from twinprint.operators.skew import salted_join
from twinprint.sources.scratch import materialize
from twinprint.sources.tables import create_report_df

# Maximum links added per pass between a leader and the earlier leaders that are its replicas.
COMPETITORS_PER_PASS = 16


def cluster_sets(collection: Collection, edges: DataFrame) -> DataFrame:
    """Return the collection's sets with their cluster's minimum molecule id and molecule count."""
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    cluster_stats = (
        components.join(collection.sets, "set_id")
        .groupBy("component")
        .agg(F.min("set_id").alias("cluster_id"), F.sum("copies").alias("cluster_size"))
    )
    assignments = salted_join(
        components, materialize(cluster_stats), "component", "set_id"
    ).drop("component")
    return with_decoded_bits(
        with_encoded_bits(collection.sets).join(assignments, "set_id", "left")
    ).withColumns(
        {
            "cluster_id": coalesce("cluster_id", "set_id"),
            "cluster_size": coalesce("cluster_size", "copies"),
        }
    )


def cluster_molecules(collection: Collection, tau: float) -> DataFrame:
    """Return ``(id, cluster_id, cluster_size)`` from single-linkage clustering at ``tau``."""
    clustered = cluster_sets(collection, spanning_edges(collection, [tau]))
    return collection.per_molecule(clustered).select("id", "cluster_id", "cluster_size")


def duplicate_counts(collection: Collection, thresholds: Sequence[float]) -> DataFrame:
    """Count the clusters and the molecules that deduplication would remove at each threshold.

    Deduplication keeps one molecule per cluster. All thresholds' graphs are contracted together.
    """
    tau_col = explode(lit(list(thresholds))).alias("tau")
    components = connected_components(
        spanning_edges(collection, thresholds), by=["tau"]
    )
    cluster_sizes = (
        collection.sets.select(col("set_id").alias("node"), "copies", tau_col)
        .join(components, ["tau", "node"], "left")
        .groupBy("tau", coalesce("component", "node"))
        .agg(F.sum("copies").alias("size"))
    )
    counts = cluster_sizes.groupBy("tau").agg(
        F.sum("size").alias("total_molecules"),
        count("*").alias("clusters"),
        count_if(col("size") > 1).alias("replica_clusters"),
        F.max("size").alias("largest_cluster"),
        F.sum(col("size") - 1).alias("duplicates"),
    )
    thresholds_df = create_report_df(counts.sparkSession, zip(thresholds), "tau double")
    report = thresholds_df.join(counts, "tau", "left").fillna(0)
    return report.withColumn(
        "duplicate_share", safe_divide("duplicates", "total_molecules")
    )


def cohesion(collection: Collection, tau: float) -> DataFrame:
    """Compute size, density and distance metrics for each cluster with more than one molecule.

    ``min_similarity`` and ``max_hops`` are measured from the root, whose id is the ``cluster_id``.
    """
    links = find_links(collection, tau).stored()
    edges = materialize(links.spanning())
    sets = materialize(
        with_encoded_bits(cluster_sets(collection, edges).where("cluster_size > 1"))
    )
    set_pair_counts = links.all().groupBy("set_id_a").sum("pairs").toDF("set_id", "own")
    clustered_counts = set_pair_counts.join(sets["set_id", "cluster_id"], "set_id")
    pair_counts = clustered_counts.groupBy("cluster_id").agg(
        F.sum("own").alias("num_pairs")
    )
    hops = _compute_root_distances(
        links, edges, sets.selectExpr("set_id AS node", "cluster_id AS component")
    )

    roots = sets.where("set_id = cluster_id").selectExpr("cluster_id", "bits AS bits_b")
    members = sets.withColumnRenamed("bits", "bits_a")
    root_similarities = with_similarity(
        with_decoded_pair_bits(salted_join(members, roots, "cluster_id", "set_id"))
    )
    cluster_stats = (
        root_similarities.join(
            hops.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        .groupBy("cluster_id")
        .agg(
            F.max("cluster_size").alias("cluster_size"),
            F.min("similarity").alias("min_similarity"),
            # In a single-set cluster, every other copy is one hop from the root.
            coalesce(F.max("hops"), lit(1)).alias("max_hops"),
        )
    )
    density = (col("num_pairs") / unordered_pair_count(col("cluster_size"))).alias(
        "density"
    )
    return cluster_stats.join(pair_counts, "cluster_id").select(
        "cluster_id", "cluster_size", "num_pairs", density, "min_similarity", "max_hops"
    )


def _compute_root_distances(
    links: Links, edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``(node, hops)`` from each cluster's root without enumerating links within crowds.

    Distances over the spanning ``edges`` are upper bounds, and members of a crowd are at most two
    hops apart. A member at least two hops farther from the root than one of its replicas gets a
    shortcut edge from that replica. This repeats until no such member remains.
    """
    edges = salted_join(edges, components.toDF("src", "component"), "src", "dst")
    if links.crowds is None:
        return hops_from_root(edges)
    while True:
        hops = materialize(hops_from_root(edges))
        members = links.crowds.members.join(
            hops.toDF("set_id", "hops"), "set_id", "left"
        ).fillna(0)
        min_hops = members.groupBy("crowd").agg(F.min("hops").alias("least"))
        members = salted_join(members, min_hops, "crowd", "set_id")
        nearest_members = members.where("hops = least").selectExpr(
            "set_id", "crowd", "0L AS priority"
        )
        distant_members = members.where("hops > least + 1")
        shortcuts = materialize(
            links.crowds.first_partners(nearest_members, distant_members, count=1)[
                "src", "dst"
            ]
        )
        if shortcuts.isEmpty():
            return hops
        new_edges = shortcuts.join(components.toDF("dst", "component"), "dst")
        edges = materialize(edges.unionByName(new_edges))


def pick_leaders(collection: Collection, tau: float) -> DataFrame:
    """Return ``(id, leader_id, similarity)`` using sphere exclusion (Butina, J. Chem. Inf. 1999).

    Molecules are ordered by replica count descending, then by id. A molecule is a leader unless an
    earlier replica is one. The rest are assigned to the earliest leader among their replicas, which
    avoids chaining. Exact duplicates get the same leader, so selection runs on distinct sets.
    """
    links = find_links(collection, tau).stored()
    degrees = (
        symmetrize_links(links.all())
        .groupBy("set_id")
        .agg(replica_count().alias("priority"))
    )
    earliest_leader = (
        _links_from_leaders(links, materialize(degrees))
        .groupBy(col("dst").alias("set_id"))
        .agg(F.min(struct(-col("src_priority"), "src", "similarity")).alias("leader"))
    )
    assignments = collection.sets.join(earliest_leader, "set_id", "left")
    return collection.per_molecule(assignments).select(
        "id",
        coalesce("leader.src", "set_id").alias("leader_id"),
        coalesce("leader.similarity", lit(1.0)).alias("similarity"),
    )


def _links_from_leaders(links: Links, priorities: DataFrame) -> DataFrame:
    """Return ``(src, dst, src_priority, similarity)``, including each follower's earliest leader.

    Leaders are first selected using only the sparse links. If no two leaders are replicas within a
    crowd, the result matches a selection over all links. Otherwise, some links between the
    conflicting leaders are added and the selection is repeated.
    """
    edges = links.sparse.where("set_id_a != set_id_b").select(
        "set_id_a", "set_id_b", "similarity"
    )
    for suffix in ("_a", "_b"):
        edges = edges.join(with_column_suffix(priorities, suffix), f"set_id{suffix}")
    a_precedes_b = "priority_a >= priority_b"
    edges = materialize(
        edges.selectExpr(
            f"if({a_precedes_b}, set_id_a, set_id_b) AS src",
            f"if({a_precedes_b}, set_id_b, set_id_a) AS dst",
            "greatest(priority_a, priority_b) AS src_priority",
            "similarity",
        )
    )
    components = connected_components(links.spanning()).withColumnRenamed("node", "dst")
    while True:
        followers = materialize(find_followers(edges.join(components, "dst")))
        leader_edges = edges.join(followers.toDF("src"), "src", "left_anti")
        if links.crowds is None:
            return leader_edges
        members = links.crowds.members.join(priorities, "set_id")
        leaders = members.join(followers.toDF("set_id"), "set_id", "left_anti")
        conflict_edges = materialize(
            links.crowds.first_partners(leaders, leaders, COMPETITORS_PER_PASS)
        )
        if conflict_edges.isEmpty():
            return leader_edges.unionByName(
                links.crowds.first_partners(leaders, members, count=1)
            )
        edges = edges.unionByName(conflict_edges)
