-- uses: good_backups
WITH retyped AS (
    SELECT * REPLACE (
        CASE
            WHEN contains(upper(command), '\LOG\') THEN 'Log'
            WHEN contains(upper(command), '\DIFF\') THEN 'Diff'
            WHEN contains(upper(command), '\FULL\') THEN 'Full'
        END AS backup_type
    )
    FROM good_backups
), members AS (
    SELECT * FROM retyped
    WINDOW db AS (PARTITION BY instance, db_key)
    QUALIFY bool_or(backup_type = 'Full') OVER db AND id >= if(
        backup_type = 'Full',
        max(id) FILTER (backup_type = 'Full') OVER db,
        max(id) FILTER (backup_type IN ('Full', 'Diff')) OVER db
    )
)
SELECT
    instance, database_name,
    row_number() OVER (PARTITION BY instance, db_key ORDER BY id)::INT AS step_no,
    id, backup_type,
    regexp_replace(restore_command, '(, REPLACE)?;$', if(backup_type = 'Full', ', REPLACE;', ';'))
        AS restore_command
FROM members
