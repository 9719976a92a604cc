-- uses: chain_steps
SELECT
    instance, db_key,
    sha256('2024-01-31|' || instance || '|' || db_key) AS ticket,
    count(*) AS step_count,
    count(*) OVER (PARTITION BY instance) AS instance_databases
FROM chain_steps
GROUP BY instance, db_key
QUALIFY row_number() OVER (PARTITION BY instance ORDER BY ticket) <= ceil(instance_databases / 10)
