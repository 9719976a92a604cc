-- The chain members of every run, planned afresh from what had ended by then.
-- uses: good_backups
SELECT * FROM good_backups JOIN runs USING (instance)
WHERE end_time <= run_ts
WINDOW db AS (PARTITION BY instance, run_ts, db_key)
QUALIFY bool_or(backup_type = 'Full') OVER db AND id >= if(
    backup_type = 'Full',
    max(id) FILTER (backup_type = 'Full') OVER db,
    max(id) FILTER (backup_type IN ('Full', 'Diff')) OVER db
)
