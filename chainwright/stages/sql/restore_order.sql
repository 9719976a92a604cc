-- uses: chain_steps
SELECT instance, id, db_key, step_no FROM chain_steps
