-- uses: good_backups, backup_attempts
WITH gaps AS (
    SELECT
        instance, db_key,
        lag(id) OVER db AS previous_id, id,
        lag(end_time) OVER db AS gap_start, end_time AS gap_end
    FROM good_backups
    WINDOW db AS (PARTITION BY instance, db_key ORDER BY end_time, id)
    QUALIFY gap_end > gap_start + INTERVAL 26 HOUR
)
SELECT *, (
    SELECT count(*) FROM backup_attempts a
    WHERE a.failed AND a.instance = g.instance AND a.db_key = g.db_key
        AND a.start_time >= g.gap_start AND a.start_time < g.gap_end
) AS failed_attempts
FROM gaps g
