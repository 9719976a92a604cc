-- uses: good_backups
SELECT
    b.instance, b.db_key, b.id, b.backup_type,
    min(greatest(b.end_time, o.end_time)) FILTER (o.backup_type = 'Full' AND o.id <= b.id)
        AS valid_from,
    min(o.end_time) FILTER (
        o.id > b.id AND (o.backup_type = 'Full' OR b.backup_type IS DISTINCT FROM 'Full')
    ) AS valid_to
FROM good_backups b
JOIN good_backups o
    ON o.instance = b.instance AND o.db_key = b.db_key AND o.backup_type IN ('Full', 'Diff')
GROUP BY b.instance, b.db_key, b.id, b.backup_type
HAVING valid_from < coalesce(valid_to, 'infinity')
