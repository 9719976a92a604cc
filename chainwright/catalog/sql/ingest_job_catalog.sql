SELECT
    instance, job_id, job_name,
    count(step_id) AS step_count,
    count(*) FILTER (step_name ILIKE 'DatabaseBackup - %') AS backup_step_count,
    CASE
        WHEN job_name IS NULL THEN 'orphan_steps'
        WHEN step_count = 0 THEN 'no_steps'
        WHEN instance NOT IN (SELECT i.instance FROM instances i) THEN 'unknown_instance'
        ELSE 'ok'
    END AS status
FROM (SELECT * FROM jobs FULL JOIN job_steps USING (instance, job_id))
GROUP BY instance, job_id, job_name
