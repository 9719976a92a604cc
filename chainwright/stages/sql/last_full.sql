-- uses: chain_steps
SELECT instance, db_key, id AS full_id FROM chain_steps WHERE backup_type = 'Full'
