-- uses: good_backups
SELECT instance, id, filechar FROM good_backups
