"""DuckDB reference queries for the exact probe searches."""

from twinprint.plans.inputs_sql import CLEAN_BITS, LIBRARY, similar

QUERY_PROBES = f"asked AS (SELECT probe_id AS id, {CLEAN_BITS} AS bits FROM probes)"

PROBE_RANGE_SEARCH = f"""
WITH {LIBRARY}, {QUERY_PROBES}
SELECT id_a AS probe_id, id, smiles, similarity
FROM {similar("asked", "library", 0.8)} JOIN library ON id = id_b
"""

PROBE_TOP_NEIGHBORS = f"""
WITH {LIBRARY}, {QUERY_PROBES}
SELECT id_a AS probe_id,
    (row_number() OVER (PARTITION BY id_a ORDER BY similarity DESC, id_b))::INT AS neighbor_rank,
    id_b AS id, similarity
FROM {similar("asked", "library", 0)} WHERE similarity > 0
QUALIFY neighbor_rank <= 25
"""
