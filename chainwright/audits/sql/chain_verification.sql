-- uses: chain_steps, command_devices
WITH first_files AS (
    SELECT instance, id, lower(path) AS file FROM command_devices WHERE stripe_no = 1
), checks AS (
    SELECT * FROM command_log JOIN first_files USING (instance, id)
    WHERE upper(command_type) = 'RESTORE_VERIFYONLY'
), steps AS (
    SELECT * FROM chain_steps LEFT JOIN first_files USING (instance, id)
)
SELECT
    s.instance, s.db_key, s.id, c.id AS verify_id,
    CASE
        WHEN c.id IS NULL THEN 'none'
        WHEN c.error_number <> 0 THEN 'failed'
        WHEN c.error_number = 0 AND c.end_time IS NOT NULL THEN 'verified'
        ELSE 'unfinished'
    END AS status
FROM steps s LEFT JOIN checks c ON c.instance = s.instance AND c.file = s.file AND c.id > s.id
QUALIFY row_number() OVER (PARTITION BY s.instance, s.id ORDER BY c.id DESC) = 1
