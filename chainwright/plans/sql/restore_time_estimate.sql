-- uses: chain_steps
SELECT
    instance, db_key,
    count(*) AS step_count,
    sum(greatest(duration_us, 0) // 1000)::BIGINT AS restore_ms,
    row_number() OVER (PARTITION BY instance ORDER BY restore_ms DESC, db_key)::INT AS slowest_rank
FROM chain_steps
GROUP BY instance, db_key
