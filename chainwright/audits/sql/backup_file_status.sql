-- uses: backup_media_files, good_backups, chain_steps
WITH named AS (
    SELECT
        instance, id, lower(path) AS file,
        EXISTS (SELECT 1 FROM chain_steps c WHERE c.instance = b.instance AND c.id = b.id)
            AS in_plan,
        EXISTS (SELECT 1 FROM chain_steps c WHERE c.instance = b.instance AND c.db_key = b.db_key)
            AS has_chain
    FROM good_backups b JOIN backup_media_files USING (instance, id)
)
SELECT
    f.instance, f.path, f.size_bytes,
    max(id) AS backup_id,
    CASE
        WHEN bool_or(in_plan) THEN 'needed'
        WHEN backup_id IS NULL THEN 'unlogged'
        WHEN NOT arg_max(has_chain, id) THEN 'no_chain'
        ELSE 'superseded'
    END AS status
FROM backup_files f LEFT JOIN named n ON n.instance = f.instance AND n.file = lower(f.path)
GROUP BY f.instance, f.path, f.size_bytes
