-- uses: merge_command_log, chain_steps
WITH backups AS (
    SELECT
        *,
        lower(rtrim(database_name, ' ')) AS db_key,
        CASE
            WHEN regexp_matches(command, '(?i)\\LOG(_COPY_ONLY)?\\') THEN 'Log'
            WHEN regexp_matches(command, '(?i)\\DIFF\\') THEN 'Diff'
            WHEN regexp_matches(command, '(?i)\\FULL(_COPY_ONLY)?\\') THEN 'Full'
        END AS backup_type,
        instr(lower(command), if(upper(command_type) = 'BACKUP_LOG', '.trn', '.bak')) AS filechar
    FROM merge_command_log
    WHERE upper(command_type) IN ('BACKUP_LOG', 'BACKUP_DATABASE')
        AND error_number = 0 AND end_time IS NOT NULL AND database_name IS NOT NULL
), members AS (
    SELECT * FROM backups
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
    (command[:filechar + 3])
        .regexp_replace('BACKUP LOG', 'RESTORE LOG', 'gi')
        .regexp_replace('BACKUP DATABASE', 'RESTORE DATABASE', 'gi')
        .regexp_replace('TO DISK', 'FROM DISK', 'gi')
        || if(backup_type = 'Full', ''' WITH NORECOVERY, REPLACE;', ''' WITH NORECOVERY;')
        AS restore_command,
    NOT EXISTS (SELECT 1 FROM chain_steps c WHERE c.instance = m.instance AND c.id = m.id) AS is_new
FROM members m
