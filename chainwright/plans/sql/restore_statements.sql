-- uses: good_backups
SELECT instance, id, backup_type, restore_command FROM good_backups
