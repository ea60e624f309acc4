"""DuckDB SQL reference queries for the flagged-pair jobs."""

from twinprint.plans.inputs_sql import FLAGS, LIBRARY, PAIRS, TANIMOTO, TAUS

CANONICAL_SUSPECT_PAIRS = f"""
WITH {FLAGS}
SELECT id_a, id_b, id_a || '_' || id_b AS pair_id, count(*) AS flags,
    count(DISTINCT screen) AS screens
FROM flags GROUP BY id_a, id_b
"""

SCORE_SUSPECT_PAIRS = f"""
WITH {LIBRARY}, {FLAGS}
SELECT id_a, id_b, a.smiles AS smiles_a, b.smiles AS smiles_b,
    coalesce(a.popcount, 0) AS popcount_a, coalesce(b.popcount, 0) AS popcount_b,
    if(popcount_a * popcount_b > 0, {TANIMOTO}, NULL) AS exact_tanimoto,
    1 - exact_tanimoto AS jaccard_distance,
    nullif(least(popcount_a, popcount_b), 0) / greatest(popcount_a, popcount_b) AS upper_bound
FROM flagged LEFT JOIN library a ON a.id = id_a LEFT JOIN library b ON b.id = id_b
"""

SCREEN_PRECISION_RECALL = f"""
WITH {PAIRS}, {FLAGS}, {TAUS},
scored AS (
    SELECT DISTINCT screen, id_a, id_b, similarity FROM flags LEFT JOIN pairs USING (id_a, id_b)
    WHERE id_a IN (SELECT id FROM library) AND id_b IN (SELECT id FROM library)
),
settings AS (
    SELECT screen, tau, (SELECT count(*) FROM pairs WHERE similarity >= tau) AS true_replicas
    FROM (SELECT DISTINCT screen FROM suspect_pairs WHERE screen IS NOT NULL), taus
)
SELECT screen, tau, count(id_a) AS flagged_pairs, true_replicas,
    count(*) FILTER (similarity >= tau) AS true_positives,
    true_positives / greatest(flagged_pairs, 1) AS precision,
    true_positives / greatest(true_replicas, 1) AS recall
FROM settings LEFT JOIN scored USING (screen) GROUP BY screen, tau, true_replicas
"""

UNFLAGGED_REPLICAS = f"""
WITH {PAIRS}, {FLAGS}
SELECT * FROM pairs ANTI JOIN flagged USING (id_a, id_b) WHERE similarity >= 0.9
"""
