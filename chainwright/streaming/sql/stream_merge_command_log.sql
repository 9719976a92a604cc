-- uses: merge_command_log
SELECT * FROM merge_command_log
