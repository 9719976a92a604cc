-- uses: backup_attempts
SELECT
    error_number,
    regexp_extract(coalesce(error_message, ''), '^[^\r\n]*')
        .regexp_replace('''.*''', '?')
        .regexp_replace('[0-9]+', '#', 'g') AS pattern,
    count(*) AS failure_count,
    count(DISTINCT instance) AS instance_count,
    min(start_time) AS first_seen,
    max(start_time) AS last_seen
FROM backup_attempts
JOIN (SELECT DISTINCT instance, id, error_message FROM command_log) USING (instance, id)
WHERE failed
GROUP BY ALL
