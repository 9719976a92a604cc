-- Every device that any command names.
WITH clauses AS (
    SELECT DISTINCT
        instance, id,
        regexp_extract_all(command, '(?i)(DISK|URL)\s*=\s*N?''(?:[^'']|'''')*''') AS found
    FROM command_log
), stripes AS (
    SELECT instance, id, generate_subscripts(found, 1)::INT AS stripe_no, unnest(found) AS clause
    FROM clauses
)
SELECT
    instance, id, stripe_no,
    upper(regexp_extract(clause, '(?i)^(DISK|URL)')) AS device_type,
    replace(regexp_extract(clause, '(?s)''(.*)''', 1), '''''', '''') AS path,
    nullif(regexp_extract(lower(path), '^(\\\\|https?://)([^/\\]*)', 2), '') AS storage_host
FROM stripes
