-- Each backup step with its job, its instance's settings and the folder its script goes into.
SELECT
    *,
    nullif(regexp_extract(command, '(?i)@Directory\s*=\s*N?''([^'',]*)', 1), '') AS directory,
    coalesce(directory, default_backup_dir) AS backup_dir,
    if(starts_with(backup_dir || '\', '\\'), '\', '') || replace(backup_dir || '\', '\\', '\')
        AS script_folder,
    step_id = min(step_id) OVER (PARTITION BY instance, job_id) AS is_lowest
FROM job_steps JOIN jobs USING (instance, job_id) LEFT JOIN instances USING (instance)
WHERE step_name ILIKE 'DatabaseBackup - %'
