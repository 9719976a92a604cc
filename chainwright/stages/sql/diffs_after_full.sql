-- uses: good_backups, last_full
SELECT instance, db_key, id, full_id
FROM good_backups JOIN last_full USING (instance, db_key)
WHERE backup_type = 'Diff' AND id > full_id
