-- uses: chain_steps
SELECT
    instance, db_key,
    max(end_time) AS recover_to,
    date_sub('microsecond', recover_to, TIMESTAMP '2024-01-31') / 1e6 AS exposure_seconds,
    date_sub('microsecond', max(end_time) FILTER (backup_type = 'Full'), TIMESTAMP '2024-01-31')
        / 1e6 AS full_age_seconds,
    exposure_seconds > 24 * 3600 AS over_limit
FROM chain_steps
GROUP BY instance, db_key
