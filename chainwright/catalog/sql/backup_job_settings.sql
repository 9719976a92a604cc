-- uses: backup_steps
SELECT
    instance, job_id, step_id, directory,
    nullif(regexp_extract(upper(command), '@BACKUPTYPE\s*=\s*N?''([^'',]*)', 1), '') AS backup_kind,
    nullif(regexp_extract(upper(command), '@VERIFY\s*=\s*N?''([^'',]*)', 1), '') AS verify,
    nullif(regexp_extract(upper(command), '@LOGTOTABLE\s*=\s*N?''([^'',]*)', 1), '')
        AS log_to_table,
    try_cast(regexp_extract(upper(command), '@CLEANUPTIME\s*=\s*([0-9]+)', 1) AS BIGINT)
        AS cleanup_hours
FROM backup_steps
