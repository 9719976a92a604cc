-- uses: good_backups
SELECT
    instance, id,
    regexp_replace(restore_command, ''' WITH NORECOVERY(, REPLACE)?;$', '') AS rewritten_text
FROM good_backups
