"""DuckDB SQL reference queries for the near-replica jobs."""

from twinprint.plans.inputs_sql import PAIRS, REPLICAS, TAUS

EXACT_SIMILARITY_JOIN = (
    f"WITH {PAIRS} SELECT id_a, id_b, similarity AS exact_tanimoto FROM pairs"
)

TOP_DUPLICATES = f"""
WITH {PAIRS}, {TAUS}
SELECT tau,
    (row_number() OVER (PARTITION BY tau ORDER BY similarity DESC, id_a, id_b))::INT AS pair_rank,
    id_a, id_b, a.smiles AS smiles_a, b.smiles AS smiles_b, similarity
FROM taus JOIN pairs ON similarity >= tau
    JOIN library a ON a.id = id_a JOIN library b ON b.id = id_b
QUALIFY pair_rank <= 100
"""

THRESHOLD_CURVE = f"""
WITH {REPLICAS}
SELECT tau_pct::INT AS tau_pct, count(id) // 2 AS num_pairs,
    count(id) FILTER (similarity = tau_pct / 100) // 2 AS boundary_pairs,
    count(DISTINCT id) AS paired_molecules,
    num_pairs / greatest((SELECT count(*) FROM library), 1) AS dedup_fraction
FROM range(80, 101) percents(tau_pct) LEFT JOIN replicas ON similarity >= tau_pct / 100
GROUP BY tau_pct
"""

NEAREST_REPLICA = f"""
WITH {REPLICAS}
SELECT id, count(other_id) AS replicas,
    first(other_id ORDER BY similarity DESC, other_id) AS nearest_id, max(similarity) AS similarity
FROM library LEFT JOIN replicas USING (id) GROUP BY id
"""
