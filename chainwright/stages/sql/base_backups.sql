-- uses: chain_steps
SELECT instance, db_key, id FROM chain_steps WHERE backup_type IN ('Full', 'Diff')
