WITH files AS (
    SELECT DISTINCT *, regexp_extract_all(lower(path), '[^/\\]+') AS pieces FROM backup_files
), levels AS (
    SELECT *, unnest(range(1, len(pieces)))::INT AS depth FROM files
)
SELECT
    instance,
    array_to_string(pieces[:depth], '\') AS folder,
    depth,
    count(*) AS file_count,
    sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes,
    max(modified_at) AS newest_at
FROM levels
GROUP BY instance, folder, depth
