"""DuckDB reference queries for the clustering jobs."""

from twinprint.plans.inputs_sql import PAIRS, REPLICAS, TANIMOTO, TAUS, components


def _cluster_ctes(*tau_pcts: int) -> str:
    return components({pct: ("library", "pairs", pct / 100) for pct in tau_pcts})


REPLICA_CLUSTERS = f"""
WITH RECURSIVE {PAIRS}, {_cluster_ctes(80)}
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM members
"""

TRUE_DUPLICATE_COUNTS = f"""
WITH RECURSIVE {PAIRS}, {TAUS}, {_cluster_ctes(80, 90, 95)},
sizes AS (SELECT graph / 100 AS tau, count(*) AS size FROM members GROUP BY graph, cluster_id)
SELECT tau, coalesce(sum(size), 0)::BIGINT AS total_molecules, count(size) AS clusters,
    count(*) FILTER (size > 1) AS replica_clusters, coalesce(max(size), 0) AS largest_cluster,
    total_molecules - clusters AS duplicates,
    duplicates / greatest(total_molecules, 1) AS duplicate_share
FROM taus LEFT JOIN sizes USING (tau) GROUP BY tau
"""

CLUSTER_COHESION = f"""
WITH RECURSIVE {REPLICAS}, {_cluster_ctes(80)},
families AS (
    SELECT cluster_id, count(*) AS cluster_size, min({TANIMOTO}) AS min_similarity
    FROM members JOIN library a USING (id) JOIN library b ON b.id = cluster_id
    GROUP BY cluster_id HAVING count(*) > 1
),
walks AS (
    SELECT cluster_id, cluster_size, cluster_id AS id, 0 AS hops FROM families
    UNION SELECT cluster_id, cluster_size, other_id, hops + 1
    FROM walks JOIN replicas USING (id) WHERE hops < cluster_size
),
shortest AS (SELECT cluster_id, min(hops) AS hops FROM walks GROUP BY cluster_id, id),
counts AS (
    SELECT cluster_id, count(*) AS num_pairs FROM members JOIN pairs ON id = id_a GROUP BY ALL
)
SELECT cluster_id, cluster_size, num_pairs,
    num_pairs / (cluster_size * (cluster_size - 1) / 2) AS density,
    min_similarity, max(hops) AS max_hops
FROM families JOIN counts USING (cluster_id) JOIN shortest USING (cluster_id) GROUP BY ALL
"""

DEDUPLICATED_LIBRARY = f"""
WITH RECURSIVE {PAIRS}, {_cluster_ctes(95)}
SELECT library.id, smiles, array_to_string(bits, ',') AS bits, count(*) - 1 AS removed
FROM library JOIN members ON cluster_id = library.id GROUP BY ALL
"""
