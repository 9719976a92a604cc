-- uses: good_backups
SELECT
    instance, id,
    backup_type AS type_when_on,
    CASE
        WHEN contains(upper(command), '\LOG\') THEN 'Log'
        WHEN contains(upper(command), '\DIFF\') THEN 'Diff'
        WHEN contains(upper(command), '\FULL\') THEN 'Full'
    END AS type_when_off
FROM good_backups
WHERE type_when_on IS DISTINCT FROM type_when_off
