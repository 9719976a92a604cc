-- uses: completed_backups
SELECT instance, id, backup_type_order FROM completed_backups
