-- uses: backup_attempts
SELECT
    instance,
    start_time::DATE AS backup_date,
    count(*) FILTER (completed AND backup_type = 'Full') AS full_count,
    count(*) FILTER (completed AND backup_type = 'Diff') AS diff_count,
    count(*) FILTER (completed AND backup_type = 'Log') AS log_count,
    count(*) FILTER (completed AND backup_type IS NULL) AS untyped_count,
    count(*) FILTER (failed) AS failed_count,
    count(*) FILTER (NOT completed AND NOT failed) AS other_count,
    count(DISTINCT db_key) FILTER (completed) AS database_count,
    sum(if(completed, greatest(date_sub('microsecond', start_time, end_time), 0), 0)) / 1e6
        AS backup_seconds
FROM backup_attempts
GROUP BY instance, backup_date
