"""DuckDB SQL batch queries that compute the streaming jobs' final results over the full feed."""

from twinprint.plans.inputs_sql import LIBRARY, MESSAGES, similar

ARRIVALS = f"""{MESSAGES},
arrivals AS (
    SELECT submission_id AS id, messages.id AS molecule, submitted_at, lab, bits
    FROM messages WHERE withdrawn IS NOT TRUE AND len(bits) > 0
)"""

STREAM_INGEST = f"""
WITH {MESSAGES}
SELECT submission_id, id,
    CASE
        WHEN id IS NULL THEN 'no_id'
        WHEN withdrawn THEN 'withdrawal'
        WHEN len(m.bits) = 0 THEN 'empty'
        ELSE 'accepted'
    END AS status,
    if(status = 'accepted', array_to_string(m.bits, ','), NULL) AS bits,
    if(status = 'accepted', len(m.bits)::INT, NULL) AS popcount
FROM messages m
"""

STREAM_FINGERPRINT_REGISTRY = f"""
WITH {ARRIVALS}
SELECT array_to_string(bits, ',') AS bits, count(*) AS submissions, min(id) AS first_submission_id,
    count(DISTINCT molecule) AS distinct_ids,
    min(submitted_at) AS first_seen, max(submitted_at) AS last_seen
FROM arrivals GROUP BY ALL
"""

STREAM_LIBRARY_SCREEN = f"""
WITH {LIBRARY}, {ARRIVALS}
SELECT id AS submission_id, count(id_b) AS matches,
    first(id_b ORDER BY similarity DESC, id_b) AS best_id, max(similarity) AS similarity
FROM arrivals LEFT JOIN {similar("arrivals", "library", 0.8)}
    ON id_a = id AND id_b IS DISTINCT FROM molecule
GROUP BY id
"""

STREAM_DAILY_REPLICA_RATE = f"""
WITH {LIBRARY}, {ARRIVALS},
known AS (SELECT DISTINCT id_a FROM {similar("arrivals", "library", 0.9)})
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day, coalesce(lab, '') AS lab,
    count(*) AS submissions, count(id_a) AS replicas, count(id_a) / count(*) AS replica_share
FROM arrivals LEFT JOIN known ON id_a = id WHERE submitted_at IS NOT NULL GROUP BY ALL
"""

STREAM_RECENT_PAIRS = f"""
WITH {ARRIVALS}
SELECT id_a AS submission_a, id_b AS submission_b, similarity,
    coalesce(a.lab = b.lab, false) AS same_lab
FROM {similar("arrivals", "arrivals", 0.8, "a.id < b.id")}
    JOIN arrivals a ON a.id = id_a JOIN arrivals b ON b.id = id_b
WHERE a.molecule != b.molecule
    AND abs(epoch_us(a.submitted_at) - epoch_us(b.submitted_at)) <= 86400000000
"""
