-- Each backup command once, with its database, folder type and outcome.
SELECT DISTINCT
    instance, id, database_name, command, start_time, end_time, error_number,
    upper(command_type) AS command_type,
    lower(rtrim(database_name, ' ')) AS db_key,
    CASE
        WHEN regexp_matches(command, '(?i)\\LOG(_COPY_ONLY)?\\') THEN 'Log'
        WHEN regexp_matches(command, '(?i)\\DIFF\\') THEN 'Diff'
        WHEN regexp_matches(command, '(?i)\\FULL(_COPY_ONLY)?\\') THEN 'Full'
    END AS backup_type,
    coalesce(error_number <> 0, false) AS failed,
    coalesce(error_number = 0, false) AND end_time IS NOT NULL AND database_name IS NOT NULL
        AS completed
FROM command_log
WHERE upper(command_type) IN ('BACKUP_LOG', 'BACKUP_DATABASE')
