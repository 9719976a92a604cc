-- Each completed backup as its statement describes it, with a restore statement for all stripes.
-- uses: good_backups, backup_media_files
WITH sources AS (
    SELECT
        instance, id,
        string_agg(
            device_type || ' = N''' || replace(path, '''', '''''') || '''', ', ' ORDER BY stripe_no
        ) AS device_list
    FROM backup_media_files
    GROUP BY instance, id
)
SELECT
    instance, db_key, id, end_time,
    statement_type AS backup_type,
    contains(option_text, 'COPY_ONLY') AS copy_only,
    if(statement_type = 'Log', 'RESTORE LOG [', 'RESTORE DATABASE [')
        || replace(database_name, ']', ']]') || '] FROM ' || device_list || ' WITH NORECOVERY'
        || if(statement_type = 'Full', ', REPLACE;', ';') AS restore_command
FROM good_backups LEFT JOIN sources USING (instance, id)
