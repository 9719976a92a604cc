SELECT DISTINCT
    instance, id, database_name, command, command_type, start_time, end_time, error_number,
    CASE
        WHEN error_number <> 0 THEN 'failed'
        WHEN end_time IS NULL THEN 'unfinished'
        WHEN error_number IS NULL THEN 'unknown'
        ELSE 'succeeded'
    END AS status
FROM command_log
