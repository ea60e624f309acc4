"""Shared CTEs for the DuckDB reference queries. They are intentionally naive."""

from collections.abc import Mapping

TAUS = "taus AS (SELECT unnest([0.80, 0.90, 0.95])::DOUBLE AS tau)"

CLEAN_BITS = """
    coalesce(list_sort(list_distinct(list_filter(bits, lambda b: b BETWEEN 0 AND 2047))), [])
"""

LIBRARY_ROWS = (
    f"library_rows AS (SELECT * REPLACE ({CLEAN_BITS} AS bits) FROM fingerprints)"
)

LIBRARY = f"""{LIBRARY_ROWS},
library AS (
    SELECT id, bits, len(bits)::INT AS popcount, min(smiles) AS smiles, min(scaffold) AS scaffold,
        min(sa_label) FILTER (sa_label IN (0, 1)) AS sa_label,
        min(sa_score) FILTER (sa_score BETWEEN 1 AND 10) AS sa_score
    FROM library_rows
    WHERE id IS NOT NULL AND len(bits) > 0
    GROUP BY id, bits
    QUALIFY bits = min(bits) OVER (PARTITION BY id)
)"""

# Tanimoto similarity between the rows aliased a and b in the enclosing query.
TANIMOTO = (
    "(len(list_intersect(a.bits, b.bits)) / len(list_distinct(a.bits || b.bits)))"
)


def similar(left: str, right: str, tau: float, condition: str = "true") -> str:
    """Build a similarity join subquery over two ``(id, bits)`` tables.

    The subquery returns ``(id_a, id_b, similarity)`` for pairs with similarity >= ``tau``.
    """
    bitmaps = """(
        SELECT id, count(*) AS size, bitstring_agg(position, 0, 2047) AS bitmap
        FROM (SELECT id, unnest(bits) AS position FROM {}) GROUP BY id
    )""".format
    return f"""(
        SELECT id_a, id_b, shared / (sizes - shared) AS similarity
        FROM (
            SELECT a.id AS id_a, b.id AS id_b, a.size + b.size AS sizes,
                bit_count(a.bitmap & b.bitmap) AS shared
            FROM {bitmaps(left)} a JOIN {bitmaps(right)} b
                ON {condition} AND least(a.size, b.size) / greatest(a.size, b.size) >= {tau}
        )
        WHERE similarity >= {tau}
    )"""


PAIRS = f"{LIBRARY}, pairs AS {similar('library', 'library', 0.8, 'a.id < b.id')}"

REPLICAS = f"""{PAIRS},
replicas AS (
    SELECT id_a AS id, id_b AS other_id, similarity FROM pairs
    UNION ALL SELECT id_b, id_a, similarity FROM pairs
)"""


def components(graphs: Mapping[object, tuple[str, str, float]]) -> str:
    """Build connected-components CTEs ending in ``members(graph, id, cluster_id)``.

    Use after WITH RECURSIVE. ``graphs`` maps each label to (molecule table, pair table, threshold).
    """
    nodes, edges = [], []
    for label, (molecules_table, pairs_table, tau) in graphs.items():
        nodes.append(f"SELECT {label} AS graph, id FROM {molecules_table}")
        edges.append(f"""
            SELECT {label} AS graph, unnest([id_a, id_b]) AS id, unnest([id_b, id_a]) AS next_id
            FROM {pairs_table} WHERE similarity >= {tau}
        """)
    return f"""nodes AS MATERIALIZED ({" UNION ALL ".join(nodes)}),
edges AS MATERIALIZED ({" UNION ALL ".join(edges)}),
reached AS (
    SELECT graph, id, id AS origin FROM nodes
    UNION
    SELECT graph, next_id, origin FROM reached JOIN edges USING (graph, id) WHERE origin < next_id
),
members AS MATERIALIZED (SELECT graph, id, min(origin) AS cluster_id FROM reached GROUP BY ALL)"""


FLAGS = """flags AS (
    SELECT least(id_a, id_b) AS id_a, greatest(id_a, id_b) AS id_b, screen
    FROM suspect_pairs WHERE id_a != id_b
),
flagged AS (SELECT DISTINCT id_a, id_b FROM flags)"""

MESSAGES = (
    f"messages AS (SELECT DISTINCT * REPLACE ({CLEAN_BITS} AS bits) FROM submissions)"
)
