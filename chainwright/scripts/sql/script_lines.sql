-- The script of every instance that is known or has a chain, each line marked with its part.
-- uses: chain_steps
WITH header AS (
    SELECT instance, [
        '/' || repeat('*', 65),
        coalesce(
            'Emergency Script Restore for ' || server_name
                || if(upper(service_name) = 'MSSQLSERVER', '', '\' || service_name),
            ''
        ),
        'Generated Jan 31 2024 12:00:00:000AM',
        'Script does not perform a tail log backup. Dataloss may occur, use only for emergency DR.',
        repeat('*', 66) || '/'
    ] AS texts
    FROM instances
), parts AS (
    SELECT instance, NULL AS db_key, 0 AS place, 'header' AS part, texts FROM header
    UNION ALL
    SELECT instance, db_key, 0, 'banner', [
        '', '', repeat('-', 8) || database_name || repeat('-', 13)
    ]
    FROM chain_steps WHERE step_no = 1
    UNION ALL
    SELECT instance, db_key, step_no, 'statement', [restore_command] FROM chain_steps
    UNION ALL
    SELECT instance, db_key, count(*) + 1, 'recovery', [
        'RESTORE DATABASE [' || replace(arg_max(database_name, id), ']', ']]') || '] WITH RECOVERY;'
    ]
    FROM chain_steps GROUP BY instance, db_key
)
SELECT
    instance,
    row_number() OVER (PARTITION BY instance ORDER BY db_key NULLS FIRST, place, n)::INT AS line_no,
    line, part
FROM (SELECT *, generate_subscripts(texts, 1) AS n, unnest(texts) AS line FROM parts)
