-- Each successful run of a backup job that gets to a script step, with the file that it names.
-- uses: script_step_reachability, output_templates
WITH script_steps AS (
    SELECT instance, job_id, min(step_id) AS step_id
    FROM job_steps JOIN script_step_reachability USING (instance, job_id)
    WHERE writes_script AND lower(step_name) = 'generate restore script'
    GROUP BY instance, job_id
), paths AS (
    SELECT DISTINCT instance, job_id, started_at, finished_at, list_reduce([
        CASE piece.token
            WHEN '$(ESCAPE_SQUOTE(STRTDT))' THEN strftime(started_at, '%Y%m%d')
            WHEN '$(ESCAPE_SQUOTE(STRTTM))' THEN strftime(started_at, '%H%M%S')
            ELSE piece.text
        END FOR piece IN pieces
    ], lambda done, part: done || part, '') AS output_path
    FROM job_history
    JOIN script_steps USING (instance, job_id)
    JOIN output_templates USING (instance, job_id, step_id)
    WHERE outcome = 'succeeded' AND finished_at IS NOT NULL
)
SELECT * FROM paths WHERE output_path IS NOT NULL
