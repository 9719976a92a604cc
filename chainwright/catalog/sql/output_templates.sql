-- Each step's output file in pieces, with all but the start of the run filled in.
WITH templates AS (
    SELECT
        *,
        if(starts_with(output_file_name, '\\'), '\', '') || replace(output_file_name, '\\', '\')
            AS template
    FROM job_steps LEFT JOIN instances USING (instance)
    WHERE output_file_name IS NOT NULL
)
SELECT instance, job_id, step_id, list_transform(
    regexp_extract_all(template, '(?s)\$\(ESCAPE_SQUOTE\([A-Z]+\)\)|.'),
    lambda piece: {
        'token': piece,
        'text': CASE piece
            WHEN '$(ESCAPE_SQUOTE(SRVR))' THEN server_name
            WHEN '$(ESCAPE_SQUOTE(SQLLOGDIR))' THEN error_log_dir
            ELSE piece
        END
    }
) AS pieces
FROM templates
