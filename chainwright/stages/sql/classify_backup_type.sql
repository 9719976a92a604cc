-- uses: good_backups
SELECT instance, id, backup_type FROM good_backups
