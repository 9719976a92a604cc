-- Each listed file in the cleaned folder of a computer, once per instance on that computer.
SELECT i.instance, f.*
FROM script_files f
JOIN instances i
    ON rtrim(replace(lower(f.parent_dir), '/', '\'), '\')
    = replace(lower('\\backups\' || i.computer_name || '\DatabaseRestore'), '/', '\')
