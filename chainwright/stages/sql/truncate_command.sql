-- uses: good_backups
SELECT instance, id, command[:filechar + 3] AS kept_text FROM good_backups
