-- Each successful run of a backup job, with its lowest backup step and its script's path.
-- uses: backup_steps
SELECT DISTINCT
    instance, job_id, step_id, started_at, finished_at,
    script_folder || server_name || '\' || server_name
        || strftime(started_at, '_DatabaseRestore_%Y%m%d_%H%M%S.txt') AS output_path
FROM job_history JOIN backup_steps USING (instance, job_id)
WHERE is_lowest AND outcome = 'succeeded' AND finished_at IS NOT NULL
