-- uses: backup_attempts
SELECT
    instance, error_number,
    count(*) AS estimated_failures,
    sum(count(*)) OVER ()::BIGINT AS total_failures
FROM backup_attempts
WHERE failed
GROUP BY instance, error_number
QUALIFY estimated_failures >= 0.001 * total_failures
