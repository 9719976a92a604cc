-- uses: backup_failure_streaks, backup_attempts
SELECT
    s.instance, s.db_key, s.command_type, failure_count, first_id, last_id,
    a.error_number AS last_error
FROM backup_failure_streaks s JOIN backup_attempts a ON a.instance = s.instance AND a.id = s.last_id
WHERE recovered_id IS NULL AND failure_count >= 3
