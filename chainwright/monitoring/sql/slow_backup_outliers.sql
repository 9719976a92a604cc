-- uses: good_backups
SELECT
    instance, id, db_key, backup_type,
    duration_us // 1000 AS duration_ms,
    median(duration_ms) OVER kind AS median_ms
FROM good_backups
WHERE backup_type IS NOT NULL AND duration_us >= 0
WINDOW kind AS (PARTITION BY instance, db_key, backup_type)
QUALIFY count(*) OVER kind >= 5 AND duration_ms > 3 * median_ms
