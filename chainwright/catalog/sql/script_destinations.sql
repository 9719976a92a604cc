-- uses: backup_steps
SELECT
    instance, job_id, step_id, backup_dir,
    script_folder || server_name || '\' || server_name || '_DatabaseRestore_20240131_000000.txt'
        AS output_path
FROM backup_steps
