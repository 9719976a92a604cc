-- uses: stated_backups, lost_backups
WITH backups AS (
    SELECT
        b.*,
        l.id IS NOT NULL OR restore_command IS NULL AS is_lost,
        if(backup_type = 'Full', b.id, max(b.id) FILTER (backup_type = 'Full' AND NOT copy_only)
            OVER (PARTITION BY b.instance, db_key ORDER BY b.id)) AS own_full_id
    FROM stated_backups b LEFT JOIN lost_backups l USING (instance, id)
), bases AS (
    SELECT b.instance, b.db_key, arg_max(f.id, b.id) AS full_id, max(b.id) AS base_id
    FROM backups b JOIN backups f ON f.instance = b.instance AND f.id = b.own_full_id
    WHERE b.backup_type <> 'Log' AND NOT b.is_lost AND NOT f.is_lost
    GROUP BY b.instance, b.db_key
)
SELECT
    instance, db_key,
    row_number() OVER so_far::INT AS step_no,
    id, backup_type, restore_command,
    NOT bool_or(is_lost) OVER (PARTITION BY instance, db_key) AS has_all_logs
FROM backups JOIN bases USING (instance, db_key)
WHERE id IN (full_id, base_id) OR id > base_id AND backup_type = 'Log' AND NOT copy_only
WINDOW so_far AS (PARTITION BY instance, db_key ORDER BY id)
QUALIFY NOT bool_or(is_lost) OVER so_far
