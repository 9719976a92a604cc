-- uses: good_backups
WITH points AS (
    SELECT
        instance, db_key,
        date_sub('microsecond', TIMESTAMP '2024-01-31', start_time) / 86400e6 AS x,
        duration_us / 1e6 AS y
    FROM good_backups
    WHERE backup_type = 'Full' AND duration_us >= 0
)
SELECT
    instance, db_key,
    count(*) AS full_count,
    regr_slope(y, x) AS slope,
    regr_intercept(y, x) + 30 * slope AS seconds_in_30_days
FROM points
GROUP BY instance, db_key
HAVING count(DISTINCT x) >= 3
