-- uses: backup_steps
SELECT instance, job_id, step_id, step_name, command FROM backup_steps
