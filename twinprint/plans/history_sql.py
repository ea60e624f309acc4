"""DuckDB reference queries for the metric file and event log jobs."""

METRICS = r"""
split AS (
    SELECT DISTINCT run_id, line_no, folder, string_split(line, ',') AS fields FROM metric_lines
),
headers AS (
    SELECT run_id, fields AS header FROM split
    WHERE line_no = 1 AND list_sort(fields)
        = ['nht', 'num_pairs', 'runtime_sec', 'shuffle_read_bytes', 'shuffle_write_bytes', 'tau']
),
named AS (
    SELECT run_id, line_no, folder,
        fields[list_position(header, 'nht')] AS tables,
        fields[list_position(header, 'tau')] AS threshold,
        fields[list_position(header, 'num_pairs')] AS pairs,
        fields[list_position(header, 'runtime_sec')] AS runtime,
        fields[list_position(header, 'shuffle_read_bytes')] AS bytes_read,
        fields[list_position(header, 'shuffle_write_bytes')] AS bytes_written,
        len(fields) = 6 AND regexp_full_match(
            concat_ws(',', tables, pairs, threshold, runtime, bytes_read, bytes_written),
            '(\d{1,18},){2}(\d{1,18}(\.\d+)?,){2}\d{0,18},\d{0,18}'
        ) AS is_valid
    FROM split LEFT JOIN headers USING (run_id) WHERE line_no > 1
),
metrics AS (
    SELECT run_id, line_no, folder, is_valid, tables::BIGINT AS nht, threshold::DOUBLE AS tau,
        pairs::BIGINT AS num_pairs, runtime::DOUBLE AS runtime_sec,
        ('0' || bytes_read)::BIGINT AS shuffle_read_bytes,
        ('0' || bytes_written)::BIGINT AS shuffle_write_bytes
    FROM named WHERE is_valid
    UNION ALL BY NAME
    SELECT run_id, line_no, folder, is_valid FROM named WHERE NOT is_valid
)"""

READ_METRIC_FILES = f"WITH {METRICS} SELECT * FROM metrics"

MERGE_GRID_METRICS = f"""
WITH {METRICS}
SELECT folder, nht, tau, run_id, num_pairs, runtime_sec, shuffle_read_bytes, shuffle_write_bytes,
    count(*) OVER setting AS versions
FROM metrics WHERE is_valid
WINDOW setting AS (PARTITION BY folder, nht, tau)
QUALIFY row_number() OVER (setting ORDER BY run_id DESC, line_no DESC) = 1
"""

TASKS = """
logged AS (SELECT DISTINCT run_id, line_no, if(json_valid(line), line, '{}') AS e FROM run_events),
starts AS (
    SELECT run_id, line_no AS start_line, e->>'Job ID' AS job_id,
        e->>'$.Properties."spark.jobGroup.id"' AS job_group,
        (e->>'Submission Time')::BIGINT AS submitted, (e->'Stage IDs')::BIGINT[] AS stage_ids
    FROM logged WHERE (e->>'Event') = 'SparkListenerJobStart'
),
owners AS (
    SELECT * FROM (SELECT run_id, start_line, job_group, unnest(stage_ids) AS stage_id FROM starts)
    QUALIFY row_number() OVER (PARTITION BY run_id, stage_id ORDER BY start_line) = 1
),
task_ends AS (
    SELECT run_id, (e->>'Stage ID')::BIGINT AS stage_id,
        coalesce((e->>'Stage Attempt ID')::BIGINT, 0) AS attempt,
        try_cast(e->>'/Task Info/Finish Time' AS BIGINT)
            - try_cast(e->>'/Task Info/Launch Time' AS BIGINT) AS task_ms,
        coalesce((e->>'/Task Metrics/Shuffle Read Metrics/Remote Bytes Read')::BIGINT, 0)
            + coalesce((e->>'/Task Metrics/Shuffle Read Metrics/Local Bytes Read')::BIGINT, 0)
            AS bytes_read,
        (e->>'/Task Metrics/Shuffle Write Metrics/Shuffle Bytes Written')::BIGINT AS bytes_written
    FROM logged WHERE (e->>'Event') = 'SparkListenerTaskEnd'
),
tasks AS (
    SELECT * FROM task_ends JOIN owners USING (run_id, stage_id)
    QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id, stage_id)
)"""

JOBS = f"""{TASKS},
ends AS (
    SELECT run_id, e->>'Job ID' AS job_id,
        first((e->>'Completion Time')::BIGINT ORDER BY line_no) AS completed
    FROM logged WHERE (e->>'Event') = 'SparkListenerJobEnd' GROUP BY ALL
),
work AS (
    SELECT run_id, start_line, count(*) AS task_count, sum(bytes_read) AS bytes_read,
        sum(bytes_written) AS bytes_written
    FROM tasks GROUP BY ALL
),
jobs AS (
    SELECT * FROM starts LEFT JOIN ends USING (run_id, job_id)
        LEFT JOIN work USING (run_id, start_line)
)"""

TASK_TOTALS = """
    coalesce(sum(task_count), 0)::BIGINT AS tasks,
    coalesce(sum(bytes_read), 0)::BIGINT AS shuffle_read_bytes,
    coalesce(sum(bytes_written), 0)::BIGINT AS shuffle_write_bytes
"""

SHUFFLE_BYTES_BY_GROUP = f"""
WITH {JOBS}
SELECT run_id, job_group, count(*) AS jobs, {TASK_TOTALS}
FROM jobs WHERE job_group IS NOT NULL GROUP BY ALL
"""

GRID_COST_BY_TABLES = f"""
WITH {JOBS},
phased AS (
    SELECT *, CASE
        WHEN job_group = 'lsh_nht_' || nht || '_base_join' THEN 'join'
        WHEN starts_with(job_group, 'lsh_nht_' || nht || '_tau_') THEN 'filter'
    END AS phase
    FROM jobs, unnest([16, 32, 64]::BIGINT[]) counts(nht)
)
SELECT nht, phase, count(DISTINCT run_id) AS runs, count(*) AS jobs,
    coalesce(sum(completed - submitted), 0)::BIGINT AS runtime_ms, {TASK_TOTALS}
FROM phased WHERE phase IS NOT NULL GROUP BY ALL
"""

STAGE_SKEW_REPORT = f"""
WITH {TASKS}
SELECT run_id, stage_id, job_group, count(*) AS tasks, max(task_ms) AS max_task_ms,
    coalesce(max(task_ms) / nullif(avg(task_ms), 0), 0) AS time_skew,
    coalesce(max(bytes_read) / nullif(sum(bytes_read), 0), 0) AS read_share
FROM tasks GROUP BY ALL
"""
