-- uses: backup_job_settings, script_destinations, chain_steps
WITH checked AS (
    SELECT instance, job_id, step_id, unnest([
        if(NOT enabled, 'disabled', NULL),
        if(log_to_table <> 'Y', 'not_logging', NULL),
        if((instance, job_id) NOT IN (
            SELECT (s.instance, s.job_id) FROM job_steps s
            WHERE lower(s.step_name) = 'generate restore script'
        ), 'no_script_step', NULL),
        if(output_path IS NULL, 'no_destination', NULL),
        if(instance NOT IN (SELECT c.instance FROM chain_steps c), 'no_full_logged', NULL)
    ]) AS problem
    FROM backup_job_settings
    JOIN script_destinations USING (instance, job_id, step_id)
    JOIN jobs USING (instance, job_id)
)
SELECT * FROM checked WHERE problem IS NOT NULL
