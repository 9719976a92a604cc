-- uses: chain_steps, backup_media_files
SELECT
    m.instance, c.db_key, m.id, m.stripe_no, m.path,
    if(count(f.path) = 0, 'missing', 'empty') AS problem
FROM backup_media_files m
JOIN chain_steps c ON c.instance = m.instance AND c.id = m.id
LEFT JOIN backup_files f ON f.instance = m.instance AND lower(f.path) = lower(m.path)
GROUP BY m.instance, c.db_key, m.id, m.stripe_no, m.path
HAVING count(f.path) = count(*) FILTER (f.size_bytes = 0)
