SELECT
    instance, job_id, step_id, output_file_name,
    if(starts_with(output_file_name, '\\'), '\', '') || replace(output_file_name, '\\', '\')
        AS template
FROM job_steps
WHERE output_file_name IS NOT NULL
