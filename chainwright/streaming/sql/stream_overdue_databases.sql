-- uses: good_backups
SELECT
    instance, db_key,
    max(end_time) AS last_backup_at,
    last_backup_at + INTERVAL 24 HOUR AS overdue_since
FROM good_backups
GROUP BY instance, db_key
QUALIFY overdue_since < max(last_backup_at) OVER ()
