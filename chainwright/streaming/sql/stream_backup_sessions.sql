-- uses: good_backups
WITH paused AS (
    SELECT *, end_time > lag(end_time) OVER times + INTERVAL 30 MINUTE AS opens_session
    FROM good_backups
    WINDOW times AS (PARTITION BY instance ORDER BY end_time)
), numbered AS (
    SELECT
        *, count(*) FILTER (opens_session) OVER (PARTITION BY instance ORDER BY end_time) AS burst
    FROM paused
)
SELECT
    instance,
    min(end_time) AS first_end,
    max(end_time) AS last_end,
    count(*) AS backup_count,
    count(DISTINCT db_key) AS database_count
FROM numbered
GROUP BY instance, burst
