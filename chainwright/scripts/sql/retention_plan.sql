-- uses: swept_files
SELECT DISTINCT path, modified_at FROM swept_files WHERE modified_at < TIMESTAMP '2024-01-29'
