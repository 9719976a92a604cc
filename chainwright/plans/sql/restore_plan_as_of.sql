-- uses: run_chains
SELECT
    instance, run_ts, database_name,
    row_number() OVER (PARTITION BY instance, run_ts, db_key ORDER BY id)::INT AS step_no,
    id, backup_type, restore_command
FROM run_chains
