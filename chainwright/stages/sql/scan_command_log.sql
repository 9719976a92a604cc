SELECT instance, id, database_name, command, command_type, start_time, end_time, error_number
FROM command_log
