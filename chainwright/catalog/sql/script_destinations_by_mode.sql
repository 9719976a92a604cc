-- uses: backup_steps
SELECT
    instance, job_id, step_id, 'Error_Log' AS script_dir,
    error_log_dir || '\DatabaseRestore_' || server_name || '_20240131_000000.txt' AS output_path
FROM backup_steps
UNION ALL
SELECT
    instance, job_id, step_id, 'C:\',
    'C:\' || server_name || '\' || server_name || '_DatabaseRestore_20240131_000000.txt'
FROM backup_steps
