-- uses: stated_backups
WITH standbys AS (
    SELECT instance, db_key, restored_at, max(id) AS applied_id
    FROM stated_backups
    JOIN (SELECT instance, max(run_ts) AS restored_at FROM runs GROUP BY instance) USING (instance)
    WHERE end_time <= restored_at
    GROUP BY instance, db_key, restored_at
    HAVING bool_or(backup_type = 'Full')
)
SELECT
    instance, db_key,
    row_number() OVER (PARTITION BY instance, db_key ORDER BY id)::INT AS step_no,
    id, backup_type, restore_command, restored_at
FROM stated_backups JOIN standbys USING (instance, db_key)
WHERE backup_type = 'Log' AND id > applied_id
