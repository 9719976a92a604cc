-- uses: chain_steps, good_backups
WITH chains AS (
    SELECT
        instance, db_key,
        min(id) AS full_id,
        max(id) FILTER (backup_type = 'Diff') AS diff_id,
        count(*) FILTER (coalesce(backup_type, 'Log') = 'Log') AS later_backups
    FROM chain_steps
    GROUP BY instance, db_key
)
SELECT
    instance, db_key, full_id, diff_id,
    coalesce(diff_id, full_id) AS boundary_id,
    count(*) FILTER (backup_type = 'Diff' AND id > full_id) AS diffs_after_full,
    later_backups
FROM chains JOIN good_backups USING (instance, db_key)
GROUP BY instance, db_key, full_id, diff_id, later_backups
