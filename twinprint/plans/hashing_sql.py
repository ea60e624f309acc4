"""DuckDB reference queries for the MinHash jobs."""

from twinprint.plans.inputs_sql import FLAGS, LIBRARY, PAIRS, TANIMOTO

HASHES = """hash_tables AS (
    SELECT nht, table_no::INT AS table_no, rand_coefficients[2 * table_no + 1]::BIGINT AS factor,
        rand_coefficients[2 * table_no + 2] AS shift
    FROM (SELECT *, unnest(range(nht)) AS table_no FROM hash_models)
),
hashes AS (
    SELECT id, nht, table_no,
        list_min([((b + 1) * factor + shift) % 2038074743 FOR b IN bits]) AS hash_value
    FROM library, hash_tables
)"""

# Number of matching bands per pair, for every model and band size.
AGREEMENTS = f"""{PAIRS}, {HASHES},
bands AS (
    SELECT id, nht, band_size, table_no // band_size AS band,
        list_sort(list((table_no, hash_value))) AS bucket
    FROM hashes, unnest([1, 2, 4, 8]) sizes(band_size) GROUP BY ALL
),
agreements AS (
    SELECT id_a, id_b, similarity, a.nht, a.band_size,
        (count(*) FILTER (a.bucket = b.bucket))::INT AS agreeing
    FROM pairs JOIN bands a ON a.id = id_a JOIN bands b
        ON b.id = id_b AND b.nht = a.nht AND b.band_size = a.band_size AND b.band = a.band
    GROUP BY ALL
)"""

MINHASH_SIGNATURES = f"""
WITH {LIBRARY}, {HASHES}
SELECT id, nht, string_agg(hash_value, ',' ORDER BY table_no) AS signature FROM hashes GROUP BY ALL
"""

HOT_BUCKET_REPORT = f"""
WITH {LIBRARY}, {HASHES},
buckets AS (
    SELECT table_no, hash_value, count(*) AS molecules, count(*) * (count(*) - 1) // 2 AS collisions
    FROM hashes WHERE nht = 64 GROUP BY ALL
)
SELECT *, collisions / greatest(sum(collisions) OVER (PARTITION BY table_no), 1) AS collision_share
FROM buckets QUALIFY molecules * 100 > (SELECT count(*) FROM library)
"""

BANDED_SIMILARITY_JOIN = f"""
WITH {AGREEMENTS}
SELECT id_a, id_b, agreeing AS bands_agreeing, similarity
FROM agreements WHERE nht = 64 AND band_size = 4 AND agreeing > 0
"""

STRICT_RADIUS_JOIN = f"""
WITH {AGREEMENTS}
SELECT id_a, id_b, 1 - similarity AS jaccard_distance
FROM agreements WHERE nht = 64 AND band_size = 1 AND agreeing > 0 AND similarity > 0.8
"""

GRID_FROM_STORED_MODELS = f"""
WITH {AGREEMENTS}
SELECT nht, id_a, id_b, agreeing AS tables_agreeing, 1 - similarity AS jaccard_distance
FROM agreements WHERE band_size = 1 AND agreeing > 0
"""

BANDING_TRADEOFF = f"""
WITH {AGREEMENTS},
buckets AS (
    SELECT band_size AS size, count(*) AS m
    FROM bands WHERE nht = 64 GROUP BY band_size, band, bucket
)
SELECT width AS band_size, 64 // width AS bands,
    (SELECT coalesce(sum(m * (m - 1) // 2), 0)::BIGINT FROM buckets WHERE size = width)
        AS collisions,
    count(agreeing) AS true_pairs, count(*) FILTER (agreeing > 0) AS found_pairs,
    found_pairs / greatest(true_pairs, 1) AS recall
FROM unnest([1, 2, 4, 8]) sizes(width) LEFT JOIN agreements ON nht = 64 AND band_size = width
GROUP BY width
"""

RECALL_BY_SIMILARITY = f"""
WITH {AGREEMENTS}
SELECT floor(round(100 * similarity, 8))::INT AS similarity_pct, count(*) AS true_pairs,
    count(*) FILTER (agreeing > 0) AS found_pairs, found_pairs / true_pairs AS recall,
    avg(1 - pow(1 - pow(similarity, 8), 8)) AS expected_recall
FROM agreements WHERE nht = 64 AND band_size = 8 GROUP BY similarity_pct
"""

SIGNATURE_ESTIMATE_ERROR = f"""
WITH {LIBRARY}, {FLAGS}, {HASHES},
estimates AS (
    SELECT id_a, id_b, a.nht, avg((a.hash_value = b.hash_value)::INT) AS estimate
    FROM flagged JOIN hashes a ON a.id = id_a
        JOIN hashes b ON b.id = id_b AND b.nht = a.nht AND b.table_no = a.table_no
    GROUP BY ALL
),
errors AS (
    SELECT nht, abs(estimate - {TANIMOTO}) AS error
    FROM estimates JOIN library a ON a.id = id_a JOIN library b ON b.id = id_b
)
SELECT nht, count(error) AS num_pairs, avg(error) AS mean_abs_error,
    sqrt(avg(error * error)) AS rms_error, max(error) AS max_abs_error
FROM hash_models LEFT JOIN errors USING (nht) GROUP BY nht
"""
