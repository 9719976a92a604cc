-- uses: restore_script
SELECT instance, count(*) AS line_count FROM restore_script GROUP BY instance
