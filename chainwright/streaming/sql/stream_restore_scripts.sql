-- uses: restore_script, good_backups
SELECT * FROM restore_script SEMI JOIN good_backups USING (instance)
