SELECT
    instance, id, database_name, command, command_type, start_time, end_time, error_number,
    change_id AS last_change_id
FROM (SELECT * FROM command_log UNION ALL BY NAME SELECT * FROM command_log_changes)
QUALIFY row_number() OVER (PARTITION BY instance, id ORDER BY change_id DESC NULLS LAST) = 1
    AND change_type IS DISTINCT FROM 'delete'
