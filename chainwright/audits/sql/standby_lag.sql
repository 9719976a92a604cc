-- uses: stated_backups, lost_backups
SELECT
    standby_id, standby_server, s.instance, lower(rtrim(database_name, ' ')) AS db_key,
    if(last_applied_id IS NULL, NULL, count(b.id)) AS logs_behind,
    min(b.id) AS next_id,
    min(b.id) FILTER (l.id IS NOT NULL OR restore_command IS NULL) AS first_lost_id,
    CASE
        WHEN last_applied_id IS NULL THEN 'not_started'
        WHEN first_lost_id IS NOT NULL THEN 'cut_off'
        WHEN logs_behind > 0 THEN 'behind'
        ELSE 'current'
    END AS status
FROM standby_databases s
LEFT JOIN stated_backups b
    ON b.instance = s.instance AND b.db_key = lower(rtrim(database_name, ' '))
    AND b.id > last_applied_id AND backup_type = 'Log' AND NOT copy_only
LEFT JOIN lost_backups l ON l.instance = b.instance AND l.id = b.id
GROUP BY standby_id, standby_server, s.instance, database_name, last_applied_id
