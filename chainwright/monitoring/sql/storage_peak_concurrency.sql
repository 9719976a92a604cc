-- uses: backup_media_files, good_backups
WITH uses AS (
    SELECT DISTINCT storage_host, instance, id, start_time, end_time
    FROM backup_media_files JOIN good_backups USING (instance, id)
    WHERE storage_host IS NOT NULL AND duration_us > 0
), loads AS (
    SELECT *, sum(change) OVER (PARTITION BY storage_host ORDER BY moment) AS load
    FROM (
        SELECT storage_host, unnest([start_time, end_time]) AS moment, unnest([1, -1]) AS change
        FROM uses
    )
)
SELECT
    storage_host,
    count(*) // 2 AS backup_count,
    max(load)::BIGINT AS peak_backups,
    first(moment ORDER BY load DESC, moment) AS peak_at
FROM loads
GROUP BY storage_host
