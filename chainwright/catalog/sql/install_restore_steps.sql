-- uses: backup_steps
WITH targets AS (
    SELECT instance, job_id, script_folder, NOT EXISTS (
        SELECT 1 FROM job_steps s
        WHERE s.instance = b.instance AND s.job_id = b.job_id
            AND lower(s.step_name) = 'generate restore script'
    ) AS needs_step
    FROM backup_steps b
    WHERE is_lowest
)
SELECT
    instance, job_id,
    s.step_id + if(needs_step AND s.step_id > 1, 1, 0) AS step_id,
    step_name, command, subsystem, database_name,
    if(needs_step IS NOT NULL AND s.step_id = 1, 3, on_success_action) AS on_success_action,
    on_success_step_id + if(needs_step AND on_success_step_id > 1, 1, 0) AS on_success_step_id,
    if(needs_step IS NOT NULL AND s.step_id = 1, 2, on_fail_action) AS on_fail_action,
    output_file_name
FROM job_steps s LEFT JOIN targets USING (instance, job_id)
UNION ALL
SELECT
    instance, job_id, 2, 'Generate Restore Script',
    'sqlcmd -E -S $(ESCAPE_SQUOTE(SRVR)) -d master -Q "EXECUTE [dbo].[RestoreCommand]" -b',
    'CmdExec', 'master', 1, 0, 2,
    script_folder || regexp_replace(
        '{SRVR}\{SRVR}_DatabaseRestore_{STRTDT}_{STRTTM}.txt',
        '\{(\w+)\}', '$(ESCAPE_SQUOTE(\1))', 'g'
    )
FROM targets
WHERE needs_step
