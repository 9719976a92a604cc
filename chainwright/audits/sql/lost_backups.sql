-- The completed backups with a stripe that is gone or empty.
-- uses: backup_media_files
SELECT DISTINCT m.instance, m.id
FROM backup_media_files m
ANTI JOIN backup_files f
    ON f.instance = m.instance AND lower(f.path) = lower(m.path) AND f.size_bytes IS DISTINCT FROM 0
