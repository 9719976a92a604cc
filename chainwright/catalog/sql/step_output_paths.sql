-- uses: output_templates
SELECT instance, job_id, step_id, list_reduce([
    CASE piece.token
        WHEN '$(ESCAPE_SQUOTE(STRTDT))' THEN '20240131'
        WHEN '$(ESCAPE_SQUOTE(STRTTM))' THEN '000000'
        ELSE piece.text
    END FOR piece IN pieces
], lambda done, part: done || part, '') AS output_path
FROM output_templates
