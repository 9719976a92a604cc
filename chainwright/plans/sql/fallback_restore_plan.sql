-- uses: good_backups
WITH fulls AS (
    SELECT instance, db_key, list(id ORDER BY id DESC) AS full_ids
    FROM good_backups
    WHERE backup_type = 'Full'
    GROUP BY instance, db_key
    HAVING count(*) > 1
), members AS (
    SELECT
        *,
        max(id) FILTER (backup_type IN ('Full', 'Diff') AND id < full_ids[1])
            OVER (PARTITION BY instance, db_key) AS base_id
    FROM good_backups JOIN fulls USING (instance, db_key)
    QUALIFY id IN (full_ids[2], base_id) OR id > base_id AND coalesce(backup_type, 'Log') = 'Log'
)
SELECT
    instance, db_key,
    row_number() OVER (PARTITION BY instance, db_key ORDER BY id)::INT AS step_no,
    id, backup_type, restore_command
FROM members
