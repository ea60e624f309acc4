"""DuckDB SQL reference queries for the profiling jobs."""

from twinprint.plans.inputs_sql import LIBRARY, LIBRARY_ROWS, TAUS

ID_SMILES_DICTIONARY = f"""
WITH {LIBRARY}
SELECT id, library.smiles, count(*) AS source_rows, count(DISTINCT r.smiles) AS distinct_smiles,
    count(DISTINCT r.bits) FILTER (len(r.bits) > 0) AS distinct_sets,
    distinct_smiles > 1 OR distinct_sets > 1 AS has_conflict
FROM library JOIN library_rows r USING (id)
GROUP BY id, library.smiles
"""

IDENTICAL_FINGERPRINT_GROUPS = f"""
WITH {LIBRARY}
SELECT min(id) AS group_id, count(*) AS molecules, popcount,
    count(DISTINCT smiles) AS distinct_smiles, count(*) * (count(*) - 1) // 2 AS num_pairs
FROM library GROUP BY bits, popcount HAVING count(*) > 1
"""

POPCOUNT_HISTOGRAM = f"""
WITH {LIBRARY_ROWS}
SELECT popcount, row_count, row_count / sum(row_count) OVER () AS row_share,
    sum(row_count) OVER (ORDER BY popcount) / sum(row_count) OVER () AS cumulative_share
FROM (SELECT len(bits)::INT AS popcount, count(*) AS row_count FROM library_rows GROUP BY ALL)
"""

POPCOUNT_PRUNING_EFFECT = f"""
WITH {LIBRARY}, {TAUS},
bounds AS (
    SELECT least(a.popcount, b.popcount) / greatest(a.popcount, b.popcount) AS bound
    FROM library a JOIN library b ON a.id < b.id
),
counts AS (
    SELECT tau, (SELECT count(*) FROM library) AS molecules,
        (SELECT count(*) FROM bounds) AS possible_pairs,
        (SELECT count(*) FROM bounds WHERE bound >= tau) AS kept_pairs
    FROM taus
)
SELECT *, possible_pairs - kept_pairs AS pruned_pairs,
    100 * pruned_pairs / greatest(possible_pairs, 1) AS pruned_pct
FROM counts
"""
