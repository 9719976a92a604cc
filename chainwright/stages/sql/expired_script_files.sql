SELECT path, parent_dir, modified_at, size_bytes
FROM script_files
WHERE modified_at < TIMESTAMP '2024-01-31' - INTERVAL 48 HOUR
