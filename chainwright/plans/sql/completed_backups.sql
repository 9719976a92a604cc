-- uses: good_backups
SELECT
    instance, id, database_name, db_key, backup_type,
    list_position(['Full', 'Diff', 'Log'], backup_type) AS backup_type_order,
    filechar
FROM good_backups
