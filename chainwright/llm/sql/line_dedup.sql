WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT
        *,
        translate(
            regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS key
    FROM (SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM split)
), common AS (
    SELECT key, max(doc_id) AS owner
    FROM keyed
    WHERE length(key) >= 20
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 3
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (doc_id < owner) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY place) FILTER (doc_id = coalesce(owner, doc_id)), ''
    )) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
