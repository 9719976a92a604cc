-- uses: command_devices, good_backups
SELECT * FROM command_devices SEMI JOIN good_backups USING (instance, id)
