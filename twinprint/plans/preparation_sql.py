"""DuckDB SQL reference queries for the preparation jobs."""

from twinprint.sources.wide import bit_columns

WIDE_ROWS = f"""wide_rows AS (
    SELECT smiles, sa_score, sa_label, cells, list_count(cells) < 2048 AS has_null,
        list_where(range(2048), list_transform(cells, lambda c: coalesce(c != 0, false))) AS bits
    FROM (SELECT smiles, sa_score, sa_label, [{", ".join(bit_columns())}] AS cells FROM molecules)
)"""

INPUT_SCHEMA_CHECK = """
WITH present AS (
    SELECT 'molecules' AS table_name, (SELECT count(*) FROM molecules) AS row_count, *
    FROM (DESCRIBE molecules)
    UNION ALL
    SELECT 'fingerprints', (SELECT count(*) FROM fingerprints), * FROM (DESCRIBE fingerprints)
),
described AS (
    SELECT table_name, row_count, list(lower(column_name)) AS names,
        min(lower(column_type)) FILTER (lower(column_name) = 'bit_0') AS bit_type,
        ['smiles', 'sa_score', 'sa_label'] || ['bit_' || n FOR n IN range(2048)] AS required
    FROM present GROUP BY table_name, row_count
)
SELECT table_name, row_count, len(missing)::INT AS missing_count,
    coalesce(array_to_string(missing[:10], ','), '') AS first_missing, bit_type,
    'id' IN names AS has_id, row_count > 0 AND len(missing) = 0 AS accepted
FROM (SELECT *, [name FOR name IN required IF name NOT IN names] AS missing FROM described)
"""

BIT_COLUMN_AUDIT = f"""
WITH {WIDE_ROWS}
SELECT bit_position::INT AS bit_position,
    count(*) FILTER (cell = 0) AS zero_rows,
    count(*) FILTER (cell = 1) AS one_rows,
    count(place) FILTER (cell IS NULL) AS null_rows,
    count(*) FILTER (cell NOT IN (0, 1)) AS other_rows,
    null_rows + other_rows = 0 AS is_binary,
    (one_rows + other_rows) / greatest(count(cell), 1) AS set_share
FROM range(2048) positions(bit_position)
    LEFT JOIN (SELECT unnest(range(2048)) AS place, unnest(cells) AS cell FROM wide_rows)
    ON place = bit_position
GROUP BY bit_position
"""

INPUT_ATTRITION = f"""
WITH {WIDE_ROWS}
SELECT count(*) AS input_rows,
    count(*) FILTER (has_null) AS null_bit_rows,
    count(*) FILTER (NOT has_null AND len(bits) = 0) AS all_zero_rows,
    count(*) FILTER (has_set AND smiles IS NULL) AS null_smiles_rows,
    count(smiles) FILTER (has_set) - count(DISTINCT smiles) FILTER (has_set) AS repeated_rows,
    count(DISTINCT smiles) FILTER (has_set) AS distinct_molecules,
    100 * all_zero_rows / greatest(input_rows - null_bit_rows, 1) AS all_zero_pct
FROM (SELECT *, NOT has_null AND len(bits) > 0 AS has_set FROM wide_rows)
"""

ASSEMBLE_FEATURES = f"""
WITH {WIDE_ROWS}
SELECT smiles, sa_score, sa_label, coalesce(array_to_string(w.bits, ','), '') AS bits,
    len(w.bits)::INT AS popcount
FROM wide_rows w WHERE NOT has_null
"""
