"""Analyze near replicas by ring scaffold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, shiftright, struct

from twinprint.functions.counting import safe_divide, total
from twinprint.functions.smiles import scaffold
from twinprint.operators.collection import Collection, expand_to_members
from twinprint.operators.pairs import symmetrize_links, cross_pairs, top_pairs
from twinprint.operators.search import find_links, link_sets
from twinprint.operators.skew import salted_join
from twinprint.sources.scratch import materialize


def with_derived_scaffold(structures: DataFrame) -> DataFrame:
    """Add the ``scaffold`` of each ``smiles``: empty if acyclic, null if it cannot be parsed.

    Equivalent scaffolds are normalized to the shortest representation found among the structures.
    """
    derived = materialize(structures.withColumn("derived", scaffold("smiles")))
    keyed = derived.select(
        *structures.columns, col("derived.key").alias("scaffold_key")
    )
    variant_counts = derived.groupBy("derived").count()
    shortest = F.min(struct(length("derived.text"), "derived.text"))["text"]
    lookup = variant_counts.groupBy(col("derived.key").alias("scaffold_key")).agg(
        shortest.alias("scaffold"), F.sum("count").alias("count")
    )
    joined = salted_join(
        keyed, lookup.drop("count"), "scaffold_key", "smiles", "left", lookup
    )
    return joined.select(*structures.columns, "scaffold")


def _group_members_by_scaffold(collection: Collection) -> DataFrame:
    """Return one row per set and scaffold, with the minimum ``id`` and the member count."""
    members = collection.members.dropna(subset=["scaffold"])
    group_cols = ["set_id", "copies", "scaffold"]
    grouped = (
        members.where("copies > 1").groupBy(group_cols).agg(F.min("id"), count("*"))
    )
    # Most sets have a single member, so they can skip the aggregation and its shuffle.
    singletons = members.where("copies = 1").selectExpr(
        *group_cols, "id", "1L AS molecules"
    )
    return materialize(singletons.union(grouped))


def replica_summary(collection: Collection, tau: float) -> DataFrame:
    """Count molecules, those with a replica, and within- and cross-scaffold pairs per scaffold.

    Cross-scaffold pairs are computed as all pairs minus within-scaffold pairs, which avoids a cross
    product of the scaffolds of two sets.
    """
    groups = _group_members_by_scaffold(collection)
    set_counts = groups.groupBy("set_id").sum("molecules").toDF("other_set_id", "known")
    links = symmetrize_links(find_links(collection, tau).stored().all())
    links = salted_join(links, set_counts, "other_set_id", "set_id", "left")
    group_counts = groups.selectExpr(
        "set_id AS other_set_id", "scaffold", "molecules AS alike"
    )
    join_keys = ["other_set_id", "scaffold"]
    joined = salted_join(
        expand_to_members(links, groups), group_counts, join_keys, "set_id", "left"
    ).fillna(0)
    replica_counts = joined.groupBy(
        "set_id", "scaffold", col("molecules").alias("paired")
    ).agg(
        expr("sum(alike - int(set_id = other_set_id))").alias("within"),
        expr("sum(known - alike)").alias("across"),
    )
    summary = (
        groups.unionByName(replica_counts, allowMissingColumns=True)
        .groupBy("scaffold")
        .agg(
            F.sum("molecules").alias("molecules"),
            total("paired").alias("paired_molecules"),
            shiftright(total(expr("paired * within")), 1).alias("pairs_within"),
            total(expr("paired * across")).alias("pairs_across"),
        )
    )
    within_share = safe_divide("pairs_within", expr("pairs_within + pairs_across"))
    return summary.withColumn("within_share", within_share)


def hops(collection: Collection, tau: float) -> DataFrame:
    """Return the replica pair count and the most similar pair for each pair of linked scaffolds."""
    groups = _group_members_by_scaffold(collection)
    group_pairs = cross_pairs(link_sets(collection, tau), groups, groups).where(
        "if(set_id_a = set_id_b, scaffold_a < scaffold_b, scaffold_a != scaffold_b)"
    )
    ordered_pairs = group_pairs.selectExpr(
        "least(scaffold_a, scaffold_b) AS first",
        "greatest(scaffold_a, scaffold_b) AS second",
        "if(scaffold_a < scaffold_b, id_a, id_b) AS first_id",
        "if(scaffold_a < scaffold_b, id_b, id_a) AS second_id",
        "molecules_a * molecules_b AS pairs",
        "similarity",
    )
    closest = F.min(struct(-col("similarity"), "first_id", "second_id"))
    return (
        ordered_pairs.groupBy("first", "second")
        .agg(
            F.sum("pairs"),
            F.max("similarity"),
            closest["first_id"],
            closest["second_id"],
        )
        .toDF("scaffold_a", "scaffold_b", "num_pairs", "max_similarity", "id_a", "id_b")
    )


def top_pairs_within(molecules: DataFrame, tau: float, n: int) -> DataFrame:
    """Return the ``n`` most similar pairs per scaffold, without comparing across scaffolds."""
    collection = Collection(molecules.dropna(subset=["scaffold"]), by=["scaffold"])
    links = link_sets(collection, tau, meet_in=["scaffold"]).where(
        "scaffold_a = scaffold_b"
    )
    return top_pairs(
        links.withColumnRenamed("scaffold_a", "scaffold"), collection, n, ["scaffold"]
    )
