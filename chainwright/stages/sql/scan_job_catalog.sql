SELECT instance, job_id, job_name, step_id, step_name, command
FROM jobs FULL JOIN job_steps USING (instance, job_id)
