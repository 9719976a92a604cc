-- uses: load_command_log, chain_steps
SELECT
    l.* EXCLUDE (status),
    CASE
        WHEN l.start_time >= TIMESTAMP '2024-01-24' THEN 'recent'
        WHEN c.id IS NOT NULL THEN 'chain'
        WHEN l.end_time IS NULL THEN 'unfinished'
    END AS kept_for
FROM load_command_log l LEFT JOIN chain_steps c ON c.instance = l.instance AND c.id = l.id
WHERE kept_for IS NOT NULL
