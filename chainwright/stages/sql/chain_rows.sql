-- uses: chain_steps
SELECT instance, id, database_name, backup_type, command, start_time, end_time FROM chain_steps
