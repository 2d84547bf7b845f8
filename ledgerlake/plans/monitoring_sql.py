"""Reference SQL (DuckDB dialect) for run monitoring."""

RUN_MONITORING_SQL = """
WITH runs AS (
    SELECT *, CAST(start_time AS DATE) AS day, CAST(date_diff('second', start_time, end_time) AS DOUBLE) AS seconds FROM job_runs
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, end_time DESC NULLS LAST, status, error_message) = 1
),
failed AS (SELECT day, job, error_message FROM runs WHERE status = 'ERROR'),
repeated AS (
    SELECT f.day, f.job, f.error_message FROM (SELECT DISTINCT * FROM failed) f JOIN failed o
        ON o.job = f.job AND o.error_message IS NOT DISTINCT FROM f.error_message AND o.day BETWEEN f.day - 89 AND f.day
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT day, job, count(*) AS runs, count(*) FILTER (status = 'ERROR') AS failures, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
    coalesce((SELECT list(error_message ORDER BY error_message) FROM repeated r WHERE r.day = runs.day AND r.job = runs.job), []) AS repeated_errors
FROM runs GROUP BY day, job
"""
