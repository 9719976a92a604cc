-- uses: good_backups
SELECT instance, id, regexp_extract(restore_command, '[^'']*$') AS options FROM good_backups
