"""Expand, count and rank the molecule pairs represented by links between sets.

Only ``molecule_pairs`` and ``cross_pairs`` enumerate every pair. Counts and rankings operate on the
links, so their cost is the same for a set with a million copies as for one with a hundred.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
)

from twinprint.functions.bitsets import floor_percent
from twinprint.functions.counting import total
from twinprint.functions.vectorized import with_encoded_bits, with_decoded_pair_bits
from twinprint.operators.collection import (
    Collection,
    filter_by_keys,
    expand_to_members,
    with_column_suffix,
)
from twinprint.operators.skew import salted_join
from twinprint.settings import THRESHOLDS
from twinprint.sources.scratch import materialize

# Columns that identify a molecule.
IDENTIFIER_COLUMNS = ("id", "source_id", "smiles")


def cross_pairs(
    links: DataFrame, members_a: DataFrame, members_b: DataFrame
) -> DataFrame:
    """Expand each link to the cross product of the members of its ``_a`` and ``_b`` sets."""
    return expand_to_members(expand_to_members(links, members_a, "_a"), members_b, "_b")


def molecule_pairs(links: DataFrame, members: DataFrame) -> DataFrame:
    """Expand links within one collection to molecule pairs with ``id_a < id_b``.

    Link-level columns, such as ``similarity``, are preserved. If the members have a ``source_id``,
    it is included for both sides of each pair.
    """
    source_cols = [name for name in members.columns if name == "source_id"]
    ids = members.select("id", "set_id", "copies", *source_cols)
    pairs = cross_pairs(links, ids, ids).where("set_id_a != set_id_b OR id_a < id_b")
    link_cols = [
        name
        for name in links.columns
        if not name.endswith(("_a", "_b")) and name != "pairs"
    ]
    swap_expr = "if(id_a < id_b, {0}_{1}, {0}_{2}) AS {0}_{1}".format
    ordered_cols = (
        expr(swap_expr(name, *order)) for name in source_cols for order in ("ab", "ba")
    )
    return pairs.select(*ordered_pair_ids(), *ordered_cols, *link_cols)


def ordered_pair_ids() -> list[Column]:
    """Return ``id_a`` and ``id_b`` expressions that put the smaller id first."""
    return [least("id_a", "id_b").alias("id_a"), greatest("id_a", "id_b").alias("id_b")]


def canonical_pairs(pairs: DataFrame) -> DataFrame:
    """Normalize pairs to ``id_a < id_b``, dropping self pairs and null ids but not duplicates."""
    other_cols = [name for name in pairs.columns if name not in ("id_a", "id_b")]
    return pairs.where("id_a != id_b").select(*ordered_pair_ids(), *other_cols)


def join_pair_molecules(
    pairs: DataFrame, molecules: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join molecule columns to both sides of each pair; ``left_semi`` only filters the pairs."""
    for suffix in ("_a", "_b"):
        pairs = pairs.join(with_column_suffix(molecules, suffix), "id" + suffix, how)
    return pairs


def salted_join_pair_molecules(
    pairs: DataFrame, molecules: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join like ``join_pair_molecules``, salting skewed ids such as a control in many pairs."""
    input_pairs = pairs = materialize(pairs)
    molecules = with_encoded_bits(molecules)
    for suffix, other in (("_a", "_b"), ("_b", "_a")):
        sizes = input_pairs.groupBy("id" + suffix).count()
        pairs = salted_join(
            pairs,
            with_column_suffix(molecules, suffix),
            "id" + suffix,
            "id" + other,
            how,
            sizes,
        )
    return with_decoded_pair_bits(pairs)


def pair_identifier_columns(pairs: DataFrame) -> list[str]:
    """Return the identifier columns present for both sides of ``pairs``, in standard order."""
    suffixed_cols = (
        name + suffix for name in IDENTIFIER_COLUMNS for suffix in ("_a", "_b")
    )
    return [name for name in suffixed_cols if name in pairs.columns]


def add_pair_identifiers(pairs: DataFrame, molecules: DataFrame) -> DataFrame:
    """Add SMILES and any source ids to a small, row-limited DataFrame of pairs.

    The pairs are broadcast, so the lookup table, which grows with the library, is only scanned.
    """
    lookup = molecules.select(
        [name for name in IDENTIFIER_COLUMNS if name in molecules.columns]
    )
    for suffix in ("_a", "_b"):
        pairs = broadcast(pairs).join(with_column_suffix(lookup, suffix), "id" + suffix)
    return pairs


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions; self links appear once.

    Columns: ``set_id``, ``copies``, ``other_set_id``, ``other_copies`` and ``similarity``.
    """
    directed = links.selectExpr("*", "explode(array(false, true)) AS mirrored")
    return directed.where("NOT mirrored OR set_id_a != set_id_b").selectExpr(
        "if(mirrored, set_id_b, set_id_a) AS set_id",
        "if(mirrored, copies_b, copies_a) AS copies",
        "if(mirrored, set_id_a, set_id_b) AS other_set_id",
        "if(mirrored, copies_a, copies_b) AS other_copies",
        "similarity",
    )


def replica_count() -> Column:
    """Count replicas per copy, as an aggregate over one set's ``symmetrize_links`` rows."""
    return expr("sum(other_copies - int(set_id = other_set_id))")


def reaches(tau: float) -> Column:
    return col("similarity") >= tau


def aggregate_by_threshold(
    df: DataFrame | GroupedData,
    agg_exprs: Callable[[float], Sequence[Column]],
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute ``agg_exprs(tau)`` in one pass, with a row per ``tau`` even for empty input."""
    metrics = [
        struct(lit(float(tau)).alias("tau"), *agg_exprs(tau)) for tau in thresholds
    ]
    aggregated = df.agg(array(*metrics).alias("figures"))
    return aggregated.select("*", inline("figures")).drop("figures")


def count_pairs(
    links: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> dict[float, int]:
    """Count the molecule pairs at or above each threshold."""
    counts = aggregate_by_threshold(
        links, lambda tau: [total("pairs", reaches(tau))], thresholds
    )
    return dict(counts.collect())


def counts_by_percent(links: DataFrame, min_pct: int) -> DataFrame:
    """Count qualifying pairs, pairs exactly on the threshold and paired molecules per ``tau_pct``.

    Thresholds run from ``min_pct`` to 100. A single pass counts every pair in both directions and
    every molecule at the similarity of its closest replica.
    """
    per_set = symmetrize_links(links).groupBy("set_id", "copies", "similarity")
    endpoints = per_set.agg((col("copies") * replica_count()).alias("ends"))
    max_similarity = F.max("similarity").over(Window.partitionBy("set_id"))
    histogram = (
        endpoints.withColumns(
            {"tau_pct": floor_percent(col("similarity")), "closest": max_similarity}
        )
        .groupBy("tau_pct")
        .agg(
            expr("sum(ends) DIV 2 AS pairs"),
            expr(
                "sum(ends) FILTER (WHERE similarity = tau_pct / 100) DIV 2 AS boundary_pairs"
            ),
            expr("sum(copies) FILTER (WHERE similarity = closest) AS molecules"),
        )
    )
    percents = links.sparkSession.range(min_pct, 101).selectExpr("int(id) AS tau_pct")
    cumulative_window = Window.orderBy(desc("tau_pct"))
    return (
        percents.join(histogram, "tau_pct", "left")
        .fillna(0)
        .select(
            "tau_pct",
            F.sum("pairs").over(cumulative_window).alias("num_pairs"),
            "boundary_pairs",
            F.sum("molecules").over(cumulative_window).alias("paired_molecules"),
        )
    )


def top_n_per_group(
    df: DataFrame, n: int, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    Each input partition applies the limit before the shuffle, so no task receives an entire group.
    """
    if not by:
        df = df.orderBy(*order).limit(n)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def first_members(
    collection: Collection, n: int, of: DataFrame | None = None
) -> DataFrame:
    """Return the ``n`` members with the smallest ids in each set, ranked in ``member_rank``.

    If ``of`` is given, only the sets in its ``set_id`` column are included.
    """
    members = collection.member_ids
    if of is not None:
        # Materialize so the ranking does not inherit the join's partitioning and hot-set skew.
        members = materialize(filter_by_keys(members, of))
    ranked = top_n_per_group(members, n, ["id"], by=["set_id"])
    return ranked.withColumnRenamed("rank", "member_rank")


def top_pairs(
    links: DataFrame, collection: Collection, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` most similar molecule pairs per group with a ``rank``, breaking ties by id.

    A link's top pair consists of its two set ids. The top pairs therefore come from the top ``n``
    links and the first ``n + 1`` members of their sets, so only those are expanded.
    """
    order = [desc("similarity"), "set_id_a", "set_id_b"]
    top_links = materialize(top_n_per_group(links, n, order, by))
    set_ids = top_links.select(explode(array("set_id_a", "set_id_b")).alias("set_id"))
    pairs = molecule_pairs(top_links, first_members(collection, n + 1, of=set_ids))
    return top_n_per_group(pairs, n, [desc("similarity"), "id_a", "id_b"], by)
