-- uses: backup_steps
WITH RECURSIVE walk AS (
    SELECT
        instance, job_id, 1::BIGINT AS next_id, []::BIGINT[] AS visited,
        false AS writes_script, NULL::VARCHAR AS ending
    FROM backup_steps
    WHERE is_lowest
    UNION ALL
    SELECT
        w.instance, w.job_id,
        if(s.on_success_action = 3, s.step_id + 1, s.on_success_step_id) AS following,
        if(s.step_id IS NULL, w.visited, w.visited || [s.step_id]) AS path,
        w.writes_script OR coalesce(lower(s.step_name) = 'generate restore script', false),
        CASE
            WHEN s.on_success_action = 1 THEN 'success'
            WHEN s.on_success_action = 2 THEN 'failure'
            WHEN s.step_id IS NULL OR s.on_success_action NOT IN (3, 4) THEN 'broken'
            WHEN list_contains(path, following) THEN 'loop'
        END
    FROM walk w
    LEFT JOIN job_steps s
        ON s.instance = w.instance AND s.job_id = w.job_id AND s.step_id = w.next_id
    WHERE w.ending IS NULL
)
SELECT
    instance, job_id,
    coalesce(array_to_string(visited, ','), '') AS step_path,
    ending, writes_script
FROM walk
WHERE ending IS NOT NULL
