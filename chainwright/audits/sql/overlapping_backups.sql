-- uses: good_backups
SELECT
    instance, db_key, b.id AS base_id, b.backup_type AS base_type, l.id AS log_id,
    date_sub('microsecond', greatest(b.start_time, l.start_time), least(b.end_time, l.end_time))
        / 1e6 AS overlap_seconds,
    if(b.id > l.id, b.end_time < l.end_time, l.end_time < b.end_time) AS ended_out_of_order
FROM good_backups b JOIN good_backups l USING (instance, db_key)
WHERE b.backup_type IN ('Full', 'Diff') AND l.backup_type = 'Log'
    AND b.duration_us > 0 AND l.duration_us > 0
    AND b.start_time < l.end_time AND l.start_time < b.end_time
