-- uses: backup_steps
SELECT instance, job_id, step_id, default_backup_dir, backup_dir FROM backup_steps
