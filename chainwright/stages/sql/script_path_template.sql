-- uses: backup_steps
SELECT instance, job_id, step_id, script_folder || regexp_replace(
    '{SRVR}\{SRVR}_DatabaseRestore_{STRTDT}_{STRTTM}.txt', '\{(\w+)\}', '$(ESCAPE_SQUOTE(\1))', 'g'
) AS template
FROM backup_steps
