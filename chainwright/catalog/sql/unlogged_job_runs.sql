-- uses: backup_job_runs, backup_job_settings, backup_attempts
WITH expected AS (
    SELECT
        instance, job_id, started_at, finished_at,
        if(backup_kind = 'LOG', 'BACKUP_LOG', 'BACKUP_DATABASE') AS expected_type
    FROM backup_job_runs JOIN backup_job_settings USING (instance, job_id, step_id)
)
SELECT r.* FROM expected r
ANTI JOIN backup_attempts a
    ON a.instance = r.instance AND a.command_type = r.expected_type
    AND a.start_time BETWEEN r.started_at AND r.finished_at
