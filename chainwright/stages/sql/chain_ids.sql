-- uses: chain_steps
SELECT instance, id FROM chain_steps
