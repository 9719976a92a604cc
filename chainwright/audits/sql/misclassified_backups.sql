-- uses: good_backups, chain_steps
SELECT
    instance, id, db_key, backup_type AS folder_type, statement_type,
    EXISTS (SELECT 1 FROM chain_steps c WHERE c.instance = b.instance AND c.id = b.id) AS in_plan,
    EXISTS (SELECT 1 FROM chain_steps c WHERE c.instance = b.instance AND c.db_key = b.db_key)
        AS has_chain
FROM good_backups b
WHERE backup_type IS DISTINCT FROM statement_type
