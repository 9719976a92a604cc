-- uses: good_backups, backup_media_files, lost_backups
WITH described AS (
    SELECT DISTINCT
        instance, db_key, id, h.backup_type, first_lsn, last_lsn, base_lsn, finished_at,
        if(h.backup_type = 'Log', first_lsn, last_lsn) AS start_lsn
    FROM good_backups
    JOIN backup_headers h USING (instance, id)
    SEMI JOIN backup_media_files USING (instance, id)
    ANTI JOIN lost_backups USING (instance, id)
    WHERE first_lsn <= last_lsn
), usable AS (
    SELECT * FROM described d
    WHERE backup_type IN ('Full', 'Log') OR backup_type = 'Diff' AND EXISTS (
        FROM described f
        WHERE (f.instance, f.db_key, f.first_lsn) = (d.instance, d.db_key, d.base_lsn)
            AND f.backup_type = 'Full'
    )
), stretch_starts AS (
    SELECT DISTINCT instance, db_key, start_lsn AS stretch FROM usable u
    WHERE NOT EXISTS (
        FROM usable e
        WHERE e.instance = u.instance AND e.db_key = u.db_key
            AND e.start_lsn < u.start_lsn AND e.last_lsn >= u.start_lsn
    )
), placed AS (
    SELECT
        u.*,
        min(last_lsn) FILTER (backup_type <> 'Log')
            OVER (PARTITION BY u.instance, u.db_key, stretch) AS from_lsn
    FROM usable u
    ASOF JOIN stretch_starts s
        ON s.instance = u.instance AND s.db_key = u.db_key AND u.start_lsn >= s.stretch
)
SELECT
    instance, db_key, from_lsn,
    max(last_lsn) AS to_lsn,
    min(finished_at) FILTER (backup_type <> 'Log') AS recover_from,
    max(finished_at) FILTER (backup_type <> 'Log' OR last_lsn > from_lsn) AS recover_to,
    count(*) FILTER (backup_type <> 'Log') AS base_count,
    count(*) FILTER (backup_type = 'Log' AND last_lsn > from_lsn) AS log_count
FROM placed
WHERE from_lsn IS NOT NULL
GROUP BY instance, db_key, from_lsn
