SELECT
    instance,
    id + 1 AS first_missing_id,
    lead(id) OVER (PARTITION BY instance ORDER BY id) - 1 AS last_missing_id,
    last_missing_id - id AS missing_count
FROM command_log
QUALIFY missing_count > 0
