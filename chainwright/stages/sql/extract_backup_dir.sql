-- uses: backup_steps
SELECT instance, job_id, step_id, directory FROM backup_steps
