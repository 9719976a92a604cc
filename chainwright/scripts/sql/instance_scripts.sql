-- Each usable script file with every instance that it could belong to.
WITH servers AS (
    SELECT instance, translate(lower(server_name), '/$', '\\') AS server FROM instances
), files AS (
    SELECT *, translate(lower(path), '/$', '\\')[:-20] AS stem
    FROM script_files
    WHERE regexp_matches(path, '(?i)[0-9]{8}_[0-9]{6}\.txt$')
        AND modified_at IS NOT NULL AND size_bytes IS DISTINCT FROM 0
)
SELECT instance, path, modified_at, path[-19:-5] AS stamp
FROM servers
JOIN files
    ON ends_with(stem, '\' || server || '_databaserestore_')
    OR ends_with(stem, '\databaserestore_' || server || '_')
