-- uses: retention_plan
SELECT path, parent_dir, modified_at, size_bytes
FROM script_files ANTI JOIN retention_plan USING (path)
