-- uses: chain_steps, backup_media_files
WITH media AS (
    SELECT
        instance, id,
        count(*) AS stripe_count,
        bool_or(device_type = 'URL') AS has_url,
        arg_min(path, stripe_no) AS first_path
    FROM backup_media_files
    GROUP BY instance, id
), steps AS (
    SELECT *, first(command) OVER (PARTITION BY instance, db_key ORDER BY id) AS full_command
    FROM chain_steps LEFT JOIN media USING (instance, id)
), checked AS (
    SELECT instance, db_key, id, unnest([
        if(backup_type IS NULL, 'untyped', NULL),
        if(filechar = 0, 'no_extension', NULL),
        if(filechar > 0 AND command[filechar + 4] <> '''', 'cut_early', NULL),
        if(stripe_count > 1, 'lost_stripes', NULL),
        if(has_url, 'url_device', NULL),
        if(regexp_matches(
            concat_ws('|', database_name, first_path), '(?i)BACKUP LOG|BACKUP DATABASE|TO DISK'
        ), 'text_rewritten', NULL),
        if(
            backup_type = 'Diff' AND contains(upper(full_command), '\FULL_COPY_ONLY\'),
            'copy_only_base', NULL
        )
    ]) AS defect
    FROM steps
)
SELECT * FROM checked WHERE defect IS NOT NULL
