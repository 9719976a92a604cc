-- uses: backup_attempts
SELECT
    instance,
    date_trunc('hour', end_time) AS hour_start,
    count(*) FILTER (completed) AS completed_count,
    count(*) FILTER (failed) AS failed_count
FROM backup_attempts
WHERE end_time IS NOT NULL AND (completed OR failed)
GROUP BY instance, hour_start
