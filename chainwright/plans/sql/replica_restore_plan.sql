-- uses: good_backups
WITH replicas AS (
    SELECT DISTINCT replica_group, instance, lower(rtrim(database_name, ' ')) AS db_key
    FROM database_catalog
    WHERE replica_group IS NOT NULL
), pool AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY replica_group, db_key ORDER BY end_time, instance, id) AS n
    FROM good_backups JOIN replicas USING (instance, db_key)
), members AS (
    SELECT * FROM pool
    WINDOW db AS (PARTITION BY replica_group, db_key)
    QUALIFY bool_or(backup_type = 'Full') OVER db AND n >= if(
        backup_type = 'Full',
        max(n) FILTER (backup_type = 'Full') OVER db,
        max(n) FILTER (backup_type IN ('Full', 'Diff')) OVER db
    )
)
SELECT
    replica_group, db_key,
    row_number() OVER (PARTITION BY replica_group, db_key ORDER BY n)::INT AS step_no,
    instance, id, backup_type, restore_command
FROM members
