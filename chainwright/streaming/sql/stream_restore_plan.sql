-- uses: restore_plan
SELECT * FROM restore_plan
