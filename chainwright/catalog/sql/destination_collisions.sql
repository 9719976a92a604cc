-- uses: backup_job_runs
SELECT
    if(starts_with(output_path, '\\'), '', instance) AS scope,
    lower(output_path) AS path_key,
    count(*) AS run_count,
    count(DISTINCT instance) AS instance_count,
    max(finished_at) AS last_finished_at
FROM backup_job_runs
WHERE output_path IS NOT NULL
GROUP BY scope, path_key
HAVING run_count > 1
