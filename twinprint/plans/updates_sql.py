"""DuckDB SQL reference queries for the update jobs, using a full recompute and diff."""

from twinprint.plans.inputs_sql import (
    LIBRARY,
    MESSAGES,
    PAIRS,
    TAUS,
    components,
    similar,
)

UPDATED = f"""{MESSAGES},
changes AS (
    SELECT * FROM messages WHERE id IS NOT NULL AND (withdrawn OR len(bits) > 0)
    QUALIFY row_number()
        OVER (PARTITION BY id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
),
updated AS (
    SELECT id, bits, NULL AS submission_id, 'kept' AS status
    FROM library ANTI JOIN changes USING (id)
    UNION ALL
    SELECT id, bits, submission_id, if(id IN (SELECT id FROM library), 'replaced', 'added')
    FROM changes WHERE withdrawn IS NOT TRUE
)"""

NEW_PAIRS = f"{PAIRS}, {UPDATED}, new_pairs AS {similar('updated', 'updated', 0.8, 'a.id < b.id')}"

LIBRARY_UPSERT = f"""
WITH {LIBRARY}, {UPDATED} SELECT * REPLACE (array_to_string(bits, ',') AS bits) FROM updated
"""

INCREMENTAL_PAIR_REFRESH = f"""
WITH {NEW_PAIRS}
SELECT id_a, id_b, pairs.similarity AS old_similarity, new_pairs.similarity AS new_similarity,
    CASE
        WHEN old_similarity IS NULL THEN 'added'
        WHEN new_similarity IS NULL THEN 'removed'
        ELSE 'changed'
    END AS status
FROM pairs FULL JOIN new_pairs USING (id_a, id_b)
WHERE old_similarity IS DISTINCT FROM new_similarity
"""

GRAPHS = {"'old'": ("library", "pairs", 0.9), "'new'": ("updated", "new_pairs", 0.9)}

INCREMENTAL_CLUSTERS = f"""
WITH RECURSIVE {NEW_PAIRS}, {components(GRAPHS)}
SELECT id, min(cluster_id) FILTER (graph = 'old') AS old_cluster_id,
    min(cluster_id) FILTER (graph = 'new') AS new_cluster_id
FROM members GROUP BY id HAVING old_cluster_id IS DISTINCT FROM new_cluster_id
"""

REDUNDANCY_HISTORY = f"""
WITH {LIBRARY}, {MESSAGES}, {TAUS},
changes AS (
    SELECT *, received_at::DATE AS day FROM messages
    WHERE id IS NOT NULL AND (withdrawn OR len(bits) > 0)
),
days AS (SELECT DISTINCT day AS as_of_day FROM changes),
winners AS (
    SELECT * FROM days JOIN changes ON day <= as_of_day
    QUALIFY row_number() OVER (
        PARTITION BY as_of_day, id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC
    ) = 1
),
daily AS (
    SELECT as_of_day, id, bits FROM (FROM days, library) ANTI JOIN winners USING (as_of_day, id)
    UNION ALL SELECT as_of_day, id, bits FROM winners WHERE withdrawn IS NOT TRUE
),
sets AS (SELECT bits, row_number() OVER (ORDER BY bits) AS id FROM daily GROUP BY bits),
named AS (SELECT as_of_day, daily.id, sets.id AS set_no FROM daily JOIN sets USING (bits)),
pairs AS (
    SELECT a.as_of_day, similarity FROM {similar("sets", "sets", 0.8)}
    JOIN named a ON a.set_no = id_a
    JOIN named b ON b.set_no = id_b AND a.as_of_day = b.as_of_day AND a.id < b.id
),
counts AS (
    SELECT as_of_day, tau, count(*) AS n FROM pairs, taus WHERE similarity >= tau GROUP BY ALL
),
sizes AS (SELECT as_of_day, tau, count(*) AS n FROM daily, taus GROUP BY ALL)
SELECT as_of_day, tau, coalesce(sizes.n, 0) AS total_molecules,
    coalesce(counts.n, 0) AS near_replica_pairs, coalesce(counts.n / sizes.n, 0) AS dedup_fraction
FROM (FROM days, taus)
LEFT JOIN sizes USING (as_of_day, tau)
LEFT JOIN counts USING (as_of_day, tau)
"""
