-- uses: chain_bases
SELECT instance, db_key, boundary_id FROM chain_bases
