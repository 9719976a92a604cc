-- uses: merge_command_log, refresh_restore_plan, swept_files
WITH plans AS (
    SELECT
        instance,
        count(DISTINCT lower(rtrim(database_name, ' '))) AS database_count,
        count(id) AS statement_count
    FROM instances LEFT JOIN refresh_restore_plan USING (instance)
    GROUP BY instance
)
SELECT
    instance,
    (SELECT count(*) FROM merge_command_log m WHERE m.instance = p.instance) AS log_rows,
    database_count, statement_count,
    5 + 4 * database_count + statement_count AS line_count,
    (
        SELECT count(*) FROM swept_files f
        WHERE f.instance = p.instance AND f.modified_at < TIMESTAMP '2024-01-29 12:00:00'
    ) AS expired_files
FROM plans p
