-- uses: instance_scripts, good_backups
WITH stored AS (
    SELECT instance, count(path) AS script_count, max(modified_at) AS newest_script_at
    FROM instances LEFT JOIN instance_scripts USING (instance)
    GROUP BY instance
)
SELECT
    instance, script_count, newest_script_at,
    count(*) FILTER (end_time > coalesce(newest_script_at, '-infinity')) AS backups_since,
    CASE
        WHEN script_count = 0 THEN 'no_script'
        WHEN backups_since > 0 THEN 'stale'
        ELSE 'current'
    END AS status
FROM stored LEFT JOIN good_backups USING (instance)
GROUP BY instance, script_count, newest_script_at
