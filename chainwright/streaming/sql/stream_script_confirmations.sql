-- uses: instance_scripts
SELECT
    h.instance, h.job_id, h.started_at,
    count(f.path) > 0 AS confirmed,
    min(f.path) AS script_path
FROM job_history h
SEMI JOIN job_steps s
    ON s.instance = h.instance AND s.job_id = h.job_id
    AND lower(s.step_name) = 'generate restore script'
LEFT JOIN instance_scripts f
    ON f.instance = h.instance AND f.stamp = strftime(h.started_at, '%Y%m%d_%H%M%S')
WHERE h.outcome = 'succeeded' AND h.finished_at IS NOT NULL
GROUP BY h.instance, h.job_id, h.started_at
