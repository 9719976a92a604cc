-- uses: chain_steps
SELECT instance, db_key, id, backup_type FROM chain_steps WHERE coalesce(backup_type, 'Log') = 'Log'
