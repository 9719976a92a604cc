-- The backups of databases with a full that no later backup displaces, in restore order.
-- A full is displaced by a later full; any other backup by a later full or differential.
-- uses: good_backups
SELECT *, row_number() OVER (PARTITION BY instance, db_key ORDER BY id)::INT AS step_no
FROM (
    SELECT * FROM good_backups
    WINDOW db AS (PARTITION BY instance, db_key)
    QUALIFY bool_or(backup_type = 'Full') OVER db AND id >= if(
        backup_type = 'Full',
        max(id) FILTER (backup_type = 'Full') OVER db,
        max(id) FILTER (backup_type IN ('Full', 'Diff')) OVER db
    )
)
