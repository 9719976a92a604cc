-- uses: chain_steps
SELECT s.instance, db_key, count(*) AS step_count, max(end_time) AS last_backup_at
FROM chain_steps s
ANTI JOIN database_catalog c
    ON c.instance = s.instance AND lower(rtrim(c.database_name, ' ')) = s.db_key
GROUP BY s.instance, db_key
