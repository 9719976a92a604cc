-- uses: backup_job_runs, chain_history
SELECT
    r.instance, job_id, started_at, output_path,
    count(DISTINCT db_key) AS database_count,
    count(id) AS statement_count,
    max(id) AS last_backup_id,
    5 + 4 * database_count + statement_count AS line_count
FROM backup_job_runs r
LEFT JOIN chain_history h
    ON h.instance = r.instance
    AND valid_from <= finished_at AND finished_at < coalesce(valid_to, 'infinity')
GROUP BY r.instance, job_id, started_at, output_path
