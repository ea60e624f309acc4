"""DuckDB reference queries for the scaffold and label jobs."""

from twinprint.plans.inputs_sql import REPLICAS, TAUS

# Every pair in both directions, joined to its two molecules (aliased a and b).
REPLICA_MOLECULES_JOIN = (
    "replicas r JOIN library a ON a.id = r.id JOIN library b ON b.id = r.other_id"
)

SCAFFOLD_REPLICA_SUMMARY = f"""
WITH {REPLICAS}
SELECT a.scaffold, count(DISTINCT a.id) AS molecules, count(DISTINCT r.id) AS paired_molecules,
    count(*) FILTER (a.scaffold = b.scaffold AND a.id < b.id) AS pairs_within,
    count(*) FILTER (a.scaffold != b.scaffold) AS pairs_across,
    pairs_within / greatest(pairs_within + pairs_across, 1) AS within_share
FROM library a LEFT JOIN replicas r ON r.id = a.id LEFT JOIN library b ON b.id = r.other_id
WHERE a.scaffold IS NOT NULL GROUP BY a.scaffold
"""

SCAFFOLD_HOPS = f"""
WITH {REPLICAS}
SELECT a.scaffold AS scaffold_a, b.scaffold AS scaffold_b, count(*) OVER hop AS num_pairs,
    similarity AS max_similarity, a.id AS id_a, b.id AS id_b
FROM {REPLICA_MOLECULES_JOIN} WHERE a.scaffold < b.scaffold
WINDOW hop AS (PARTITION BY a.scaffold, b.scaffold)
QUALIFY row_number() OVER (hop ORDER BY similarity DESC, a.id, b.id) = 1
"""

SCAFFOLD_TOP_PAIRS = f"""
WITH {REPLICAS}
SELECT a.scaffold, (row_number() OVER series)::INT AS pair_rank,
    a.id AS id_a, b.id AS id_b, similarity
FROM {REPLICA_MOLECULES_JOIN} WHERE a.scaffold = b.scaffold AND a.id < b.id
WINDOW series AS (PARTITION BY a.scaffold ORDER BY similarity DESC, a.id, b.id)
QUALIFY pair_rank <= 25
"""

LABEL_AGREEMENT = f"""
WITH {REPLICAS}, {TAUS},
compared AS (
    SELECT similarity, a.sa_label = b.sa_label AS agree, abs(a.sa_score - b.sa_score) AS gap
    FROM {REPLICA_MOLECULES_JOIN} WHERE a.id < b.id
)
SELECT tau, count(similarity) AS num_pairs, count(agree) AS labelled_pairs,
    count(*) FILTER (agree) AS agreeing_pairs,
    agreeing_pairs / greatest(labelled_pairs, 1) AS agreement, avg(gap) AS mean_score_gap
FROM taus LEFT JOIN compared ON similarity >= tau GROUP BY tau
"""

LABEL_CONFLICTS = f"""
WITH {REPLICAS}
SELECT a.id AS easy_id, b.id AS hard_id, similarity, b.sa_score - a.sa_score AS score_gap
FROM {REPLICA_MOLECULES_JOIN} WHERE a.sa_label = 0 AND b.sa_label = 1 AND similarity >= 0.9
"""

NEIGHBOR_SCORE_FILL = f"""
WITH {REPLICAS}
SELECT a.id, count(b.sa_score) AS scored_replicas,
    sum(similarity * b.sa_score) / sum(similarity) FILTER (b.sa_score IS NOT NULL) AS filled_score
FROM library a LEFT JOIN replicas r ON r.id = a.id LEFT JOIN library b ON b.id = r.other_id
WHERE a.sa_score IS NULL GROUP BY a.id
"""

REPLICA_BIT_EFFECTS = f"""
WITH {REPLICAS},
differences AS (
    SELECT unnest(list_filter(a.bits, lambda bit: NOT list_contains(b.bits, bit))) AS bit_position,
        a.sa_score AS with_bit, b.sa_score AS without_bit
    FROM replicas JOIN library a USING (id) JOIN library b ON b.id = other_id
    WHERE a.sa_score IS NOT NULL AND b.sa_score IS NOT NULL
)
SELECT bit_position, count(*) AS num_pairs,
    count(*) FILTER (with_bit > without_bit) AS harder_pairs,
    count(*) FILTER (with_bit < without_bit) AS easier_pairs,
    avg(with_bit) AS mean_score_with, avg(without_bit) AS mean_score_without
FROM differences GROUP BY bit_position
"""
