-- uses: good_backups
WITH based AS (
    SELECT
        *,
        end_time <= TIMESTAMP '2024-01-29 12:00:00' AS in_time,
        max(id) FILTER (in_time AND backup_type = 'Full') OVER db AS full_id,
        max(id) FILTER (in_time AND backup_type IN ('Full', 'Diff')) OVER db AS base_id
    FROM good_backups
    WINDOW db AS (PARTITION BY instance, db_key)
), candidates AS (
    SELECT
        *,
        min(id) FILTER (backup_type = 'Log' AND end_time >= TIMESTAMP '2024-01-29 12:00:00')
            OVER (PARTITION BY instance, db_key) AS stop_id
    FROM based
    WHERE full_id IS NOT NULL AND (id IN (full_id, base_id) OR id > base_id AND backup_type = 'Log')
)
SELECT
    instance, db_key,
    row_number() OVER (PARTITION BY instance, db_key ORDER BY id)::INT AS step_no,
    id, backup_type,
    restore_command[:-2] || if(id = stop_id, ', STOPAT = N''2024-01-29T12:00:00'';', ';')
        AS restore_command,
    stop_id IS NOT NULL AS reaches_target
FROM candidates
WHERE id <= coalesce(stop_id, id)
