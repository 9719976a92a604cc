-- uses: backup_attempts
SELECT
    c.instance, c.database_name, recovery_model,
    count(id) AS log_attempts,
    if(recovery_model = 'SIMPLE', 'needless_log_backups', 'no_log_backups') AS problem
FROM database_catalog c
LEFT JOIN backup_attempts a
    ON a.instance = c.instance AND a.db_key = lower(rtrim(c.database_name, ' '))
    AND a.command_type = 'BACKUP_LOG' AND a.start_time >= TIMESTAMP '2024-01-29'
WHERE state = 'ONLINE'
GROUP BY c.instance, c.database_name, recovery_model
HAVING recovery_model = 'SIMPLE' AND log_attempts > 0
    OR recovery_model IN ('FULL', 'BULK_LOGGED') AND count(*) FILTER (completed) = 0
