-- uses: apply_script_retention
SELECT
    rtrim(replace(lower(parent_dir), '/', '\'), '\') AS folder,
    count(*) AS file_count,
    sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes,
    min(modified_at) AS oldest_at
FROM apply_script_retention
WHERE modified_at < TIMESTAMP '2024-01-29'
    AND regexp_matches(path, '(?i)DatabaseRestore_[^/\\]*\.txt$')
GROUP BY folder
