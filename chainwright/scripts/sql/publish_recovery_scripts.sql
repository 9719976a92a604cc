-- uses: script_lines, good_backups, tail_log_restore_plan, point_in_time_restore_plan
-- uses: strict_restore_plan, restore_plan_without_copy_only
WITH plans AS (
    SELECT instance, 'tail_log' AS plan, db_key, step_no, id, statement FROM tail_log_restore_plan
    UNION ALL
    SELECT instance, 'point_in_time', db_key, step_no, id, restore_command
    FROM point_in_time_restore_plan
    UNION ALL
    SELECT instance, 'strict', db_key, step_no, id, restore_command FROM strict_restore_plan
    UNION ALL
    SELECT
        instance, 'without_copy_only', lower(rtrim(database_name, ' ')), step_no, id,
        restore_command
    FROM restore_plan_without_copy_only
), sections AS (
    SELECT
        instance, plan, p.db_key,
        ['', '', repeat('-', 8) || arg_min(database_name, id) || repeat('-', 13)]
            || list(coalesce(statement, '-- no device for backup ' || id) ORDER BY step_no)
            || ['RESTORE DATABASE [' || replace(arg_max(database_name, id), ']', ']]')
                || '] WITH RECOVERY;'] AS texts
    FROM plans p LEFT JOIN good_backups USING (instance, id) SEMI JOIN instances USING (instance)
    GROUP BY instance, plan, p.db_key
    UNION ALL
    SELECT instance, plan, NULL, list(
        if(plan = 'tail_log' AND line_no = 4, 'Script performs a tail log backup.', line)
        ORDER BY line_no
    )
    FROM script_lines, unnest(['tail_log', 'point_in_time', 'strict', 'without_copy_only']) p(plan)
    WHERE part = 'header'
    GROUP BY instance, plan
)
SELECT
    instance, plan,
    row_number() OVER (PARTITION BY instance, plan ORDER BY db_key NULLS FIRST, n)::INT AS line_no,
    line
FROM (SELECT *, generate_subscripts(texts, 1) AS n, unnest(texts) AS line FROM sections)
