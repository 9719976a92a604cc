-- uses: run_chains
WITH pairs AS (
    SELECT *, lag(run_ts) OVER (PARTITION BY instance ORDER BY run_ts) AS previous_run_ts FROM runs
)
SELECT
    p.instance, p.run_ts, p.previous_run_ts, c.db_key, c.id, c.backup_type,
    if(max(c.run_ts) = p.run_ts, 'added', 'removed') AS change
FROM pairs p
JOIN run_chains c ON c.instance = p.instance AND c.run_ts IN (p.run_ts, p.previous_run_ts)
WHERE p.previous_run_ts IS NOT NULL
GROUP BY p.instance, p.run_ts, p.previous_run_ts, c.db_key, c.id, c.backup_type
HAVING count(*) = 1
