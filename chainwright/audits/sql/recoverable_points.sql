-- uses: chain_steps, missing_chain_files
WITH steps AS (
    SELECT
        *, min(id) FILTER (is_broken) OVER (PARTITION BY instance, db_key ORDER BY id) AS break_id
    FROM chain_steps
    LEFT JOIN (SELECT DISTINCT instance, id, true AS is_broken FROM missing_chain_files)
        USING (instance, id)
)
SELECT
    instance, db_key,
    count(*) AS step_count,
    count(*) FILTER (break_id IS NULL) AS usable_steps,
    min(break_id) AS first_broken_id,
    max(end_time) FILTER (break_id IS NULL) AS recover_to
FROM steps
GROUP BY instance, db_key
