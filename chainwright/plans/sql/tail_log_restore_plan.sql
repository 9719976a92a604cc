-- uses: chain_steps
WITH members AS (
    SELECT s.* FROM chain_steps s
    SEMI JOIN database_catalog c
        ON c.instance = s.instance AND lower(rtrim(c.database_name, ' ')) = s.db_key
        AND c.state = 'ONLINE' AND c.recovery_model IN ('FULL', 'BULK_LOGGED')
), tails AS (
    SELECT
        instance, db_key, step_no,
        ' LOG [' || replace(database_name, ']', ']]') || '] ' AS target,
        ' DISK = N''tail_' || id || '.trn'' WITH NORECOVERY;' AS device
    FROM members
    QUALIFY id = max(id) OVER (PARTITION BY instance, db_key)
)
SELECT
    instance, db_key, step_no, id, backup_type,
    regexp_replace(restore_command, ', REPLACE;$', ';') AS statement
FROM members
UNION ALL
SELECT instance, db_key, 0, NULL, 'Tail', 'BACKUP' || target || 'TO' || device FROM tails
UNION ALL
SELECT instance, db_key, step_no + 1, NULL, 'Tail', 'RESTORE' || target || 'FROM' || device
FROM tails
