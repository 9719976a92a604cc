-- uses: chain_steps
SELECT instance, database_name, step_no, id, backup_type, restore_command FROM chain_steps
