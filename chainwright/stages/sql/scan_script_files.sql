SELECT path, parent_dir, modified_at, rtrim(replace(lower(parent_dir), '/', '\'), '\') AS folder
FROM script_files
