-- uses: stated_backups
WITH fulls AS (
    SELECT instance, db_key, id AS full_id, copy_only AS full_is_copy
    FROM stated_backups
    WHERE backup_type = 'Full'
    QUALIFY row_number() OVER (PARTITION BY instance, db_key ORDER BY copy_only, id DESC) = 1
), members AS (
    SELECT
        *,
        max(id) FILTER (id = full_id OR backup_type = 'Diff' AND NOT full_is_copy)
            OVER (PARTITION BY instance, db_key) AS base_id
    FROM stated_backups JOIN fulls USING (instance, db_key)
    QUALIFY id IN (full_id, base_id) OR id > base_id AND backup_type = 'Log' AND NOT copy_only
)
SELECT
    instance, db_key,
    row_number() OVER (PARTITION BY instance, db_key ORDER BY id)::INT AS step_no,
    id, backup_type, restore_command
FROM members
