SELECT instance, job_id, step_id, job_name, enabled, step_name
FROM jobs JOIN job_steps USING (instance, job_id)
