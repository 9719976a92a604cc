-- uses: script_lines
SELECT instance, line_no, line FROM script_lines SEMI JOIN instances USING (instance)
