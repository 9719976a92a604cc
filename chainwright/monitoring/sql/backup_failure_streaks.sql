-- uses: backup_attempts
WITH ordered AS (
    SELECT *, count(*) FILTER (completed) OVER series AS successes, lead(id) OVER series AS next_id
    FROM backup_attempts
    WHERE db_key IS NOT NULL AND (failed OR completed)
    WINDOW series AS (PARTITION BY instance, db_key, command_type ORDER BY id)
)
SELECT
    instance, db_key, command_type,
    min(id) AS first_id,
    max(id) AS last_id,
    count(*) AS failure_count,
    first(start_time ORDER BY id) AS began_at,
    last(next_id ORDER BY id) AS recovered_id
FROM ordered
WHERE failed
GROUP BY instance, db_key, command_type, successes
