"""Incrementally apply molecule inserts, updates and deletes to stored results.

The library is stored as a ledger holding the latest record for each id. Pairs and clusters are
updated by searching only for the molecules that changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when

from twinprint.functions.bitsets import has_bits, to_bit_set
from twinprint.functions.vectorized import with_encoded_bits, with_decoded_bits
from twinprint.operators.collection import Collection, filter_by_keys
from twinprint.operators.graphs import connected_components
from twinprint.operators.pairs import cross_pairs, join_pair_molecules, ordered_pair_ids
from twinprint.operators.search import match_sets, spanning_edges
from twinprint.operators.skew import salted_join
from twinprint.sources.scratch import materialize

# Columns of a change record, in comparison order. The greatest record for an id takes precedence.
LEDGER_ENTRY_COLUMNS = ("submitted_at", "submission_id", "bits")


def init_ledger(molecules: DataFrame) -> DataFrame:
    """Create the initial ledger for a library with no submissions."""
    return molecules.selectExpr(
        "id",
        "timestamp(NULL) AS submitted_at",
        "bigint(NULL) AS submission_id",
        "bits",
        "true AS is_original",
    )


def get_latest_changes(submissions: DataFrame, *by: Column) -> DataFrame:
    """Return the latest change for each id as ``(id, *by, last)``.

    ``last`` is a struct of ``LEDGER_ENTRY_COLUMNS``. Withdrawals have null bits.
    """
    is_withdrawn = col("withdrawn").eqNullSafe(True)
    return (
        submissions.where(col("id").isNotNull() & (is_withdrawn | has_bits("bits")))
        .withColumn("bits", when(~is_withdrawn, to_bit_set("bits")))
        .groupBy("id", *by)
        .agg(F.max(struct(*LEDGER_ENTRY_COLUMNS)).alias("last"))
    )


def merge_submissions(ledger: DataFrame, submissions: DataFrame) -> DataFrame:
    """Upsert submissions into the ledger, keeping the latest by event time, then submission id.

    Withdrawals are kept as tombstones with null bits, so a late-arriving older record cannot
    restore the molecule. This makes the merge idempotent and order-independent.
    For small batches, the ledger is copied without shuffling its fingerprints.
    """
    entry = struct(*LEDGER_ENTRY_COLUMNS)
    latest = materialize(get_latest_changes(submissions))
    joined = with_decoded_bits(with_encoded_bits(ledger).join(latest, "id", "left"))
    existing = joined.withColumn("last", greatest("last", entry))
    inserts = latest.join(ledger, "id", "left_anti").withColumn(
        "is_original", lit(False)
    )
    return (
        existing.select(inserts.columns)
        .union(inserts)
        .select("id", "last.*", "is_original")
    )


def current_molecules(ledger: DataFrame) -> DataFrame:
    """Return the active ledger entries, excluding tombstones."""
    return ledger.where("bits IS NOT NULL")


def rebase(ledger: DataFrame, molecules: DataFrame) -> DataFrame:
    """Replay the ledger's submissions on a new base table of ``molecules``."""
    submissions = ledger.where("submission_id IS NOT NULL").withColumn(
        "withdrawn", isnull("bits")
    )
    return merge_submissions(init_ledger(molecules), submissions)


def changed_molecules(
    before: DataFrame, after: DataFrame, rebased: bool = False
) -> DataFrame:
    """Return ``(id, bits)`` for each id whose set differs between two ledger snapshots.

    Unless the ledger was ``rebased`` in between, only ids with a submission need to be compared.
    """
    previous = before.select("id", "bits")
    if not rebased:
        after = after.where("submission_id IS NOT NULL")
        previous = with_decoded_bits(
            filter_by_keys(with_encoded_bits(previous, pinned=True), after.select("id"))
        )
    joined = after.join(previous.toDF("id", "old_bits"), "id", "full")
    return materialize(joined.where("NOT bits <=> old_bits").select("id", "bits"))


def pair_changes(
    pairs: DataFrame, changed: DataFrame, library: DataFrame, tau: float
) -> DataFrame:
    """Return the changes to stored pairs as ``(id_a, id_b, old_similarity, new_similarity)``.

    ``library`` holds the molecules after the changes. Only changed molecules are used as queries.
    """
    flagged = join_pair_molecules(
        pairs, changed.selectExpr("id", "true AS changed"), "left"
    )
    old_pairs = flagged.where("changed_a OR changed_b").select(
        "id_a", "id_b", "similarity"
    )
    queries = Collection(current_molecules(changed), store_molecules=False)
    targets = Collection(library.select("id", "bits"), store_molecules=False)
    matched = cross_pairs(
        match_sets(queries, targets, tau), queries.members, targets.members
    )
    new_pairs = (
        matched.where("id_a != id_b")
        .select(*ordered_pair_ids(), "similarity")
        .distinct()
    )
    return _diff_tables(old_pairs, new_pairs, ["id_a", "id_b"], "similarity")


def cluster_changes(
    clusters: DataFrame, changed: DataFrame, library: DataFrame, tau: float
) -> DataFrame:
    """Return the changes to stored clusters as ``(id, old_cluster_id, new_cluster_id)``.

    A cluster with a deleted or updated member may have split, so its members are reclustered
    together with the changed molecules. Every other cluster is still connected and is contracted
    to a single node, which can only merge with another through a changed molecule.
    """
    affected_clusters = materialize(
        clusters.join(changed, "id", "left_semi").select("cluster_id").distinct()
    )
    unaffected_members = salted_join(
        clusters, affected_clusters, "cluster_id", "id", "left_anti"
    )
    affected_members = salted_join(clusters, affected_clusters, "cluster_id", "id")
    recluster_ids = affected_members.select("id").union(changed.select("id"))
    encoded = with_encoded_bits(library.select("id", "bits"), pinned=True)
    to_recluster = Collection(with_decoded_bits(filter_by_keys(encoded, recluster_ids)))
    nodes = to_recluster.members.selectExpr("id", "set_id AS node").union(
        unaffected_members["id", "cluster_id"]
    )

    # All unchanged duplicates of a set share a cluster, so the set's minimum id identifies it.
    queries = Collection(current_molecules(changed), store_molecules=False)
    targets = Collection(
        with_decoded_bits(encoded.join(changed, "id", "anti")), store_molecules=False
    )
    cross_links = match_sets(queries, targets, tau).selectExpr(
        "set_id_a AS id_a", "set_id_b AS id_b"
    )
    edges = spanning_edges(to_recluster, [tau])["src", "dst"].union(
        join_pair_molecules(cross_links, nodes)["node_a", "node_b"]
    )
    components = connected_components(edges.where("src != dst"))
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    relabeled = nodes.join(
        salted_join(components, min_nodes, "component", "node"), "node", "left"
    )
    new_clusters = relabeled.selectExpr("id", "coalesce(least, node) AS cluster_id")
    return _diff_tables(clusters, new_clusters, ["id"], "cluster_id")


def _diff_tables(
    old: DataFrame, new: DataFrame, key_cols: list[str], value_col: str
) -> DataFrame:
    joined = old.withColumnRenamed(value_col, f"old_{value_col}").join(
        new.withColumnRenamed(value_col, f"new_{value_col}"), key_cols, "full"
    )
    return joined.where(f"NOT old_{value_col} <=> new_{value_col}")


def apply_differences(
    table: DataFrame, differences: DataFrame, value_col: str
) -> DataFrame:
    """Upsert ``differences`` into ``table``, deleting rows whose new value is null."""
    key_cols = [name for name in table.columns if name != value_col]
    upserts = differences.select(
        *key_cols, col(f"new_{value_col}").alias(value_col)
    ).dropna(subset=[value_col])
    return table.join(differences, key_cols, "left_anti").unionByName(upserts)
