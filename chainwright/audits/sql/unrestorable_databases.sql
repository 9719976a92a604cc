-- uses: backup_attempts, chain_steps
WITH left_out AS (
    SELECT * FROM (SELECT *, lower(rtrim(database_name, ' ')) AS db_key FROM database_catalog)
    ANTI JOIN chain_steps USING (instance, db_key)
)
SELECT
    instance, c.database_name, state,
    count(id) AS attempt_count,
    count(*) FILTER (completed) AS completed_count,
    CASE
        WHEN attempt_count = 0 THEN 'not_logged'
        WHEN completed_count = 0 THEN 'no_success'
        ELSE 'no_full'
    END AS reason
FROM left_out c LEFT JOIN backup_attempts USING (instance, db_key)
GROUP BY instance, c.database_name, state
