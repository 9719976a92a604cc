-- Each completed backup with everything that its text says.
-- uses: backup_attempts
SELECT
    *,
    instr(lower(command), if(command_type = 'BACKUP_LOG', '.trn', '.bak'))::INT AS filechar,
    (command[:filechar + 3])
        .regexp_replace('BACKUP LOG', 'RESTORE LOG', 'gi')
        .regexp_replace('BACKUP DATABASE', 'RESTORE DATABASE', 'gi')
        .regexp_replace('TO DISK', 'FROM DISK', 'gi')
        || if(backup_type = 'Full', ''' WITH NORECOVERY, REPLACE;', ''' WITH NORECOVERY;')
        AS restore_command,
    upper(regexp_extract(command, '[^'']*$')) AS option_text,
    CASE
        WHEN command_type = 'BACKUP_LOG' THEN 'Log'
        WHEN contains(option_text, 'DIFFERENTIAL') THEN 'Diff'
        ELSE 'Full'
    END AS statement_type,
    epoch_us(end_time) - epoch_us(start_time) AS duration_us
FROM backup_attempts
WHERE completed
