-- uses: chain_steps
WITH steps AS (
    SELECT DISTINCT s.instance, db_key, s.id, h.backup_type, first_lsn, last_lsn, base_lsn
    FROM chain_steps s
    LEFT JOIN backup_headers h ON h.instance = s.instance AND h.id = s.id AND first_lsn <= last_lsn
)
SELECT
    instance, db_key, lag(id) OVER in_order AS previous_id, id,
    CASE
        WHEN backup_type = 'Diff' AND lag(backup_type) OVER in_order = 'Full'
            AND base_lsn <> lag(first_lsn) OVER in_order THEN 'wrong_base'
        WHEN backup_type = 'Log' AND lag(last_lsn) OVER in_order IS NOT NULL
            AND first_lsn > max(last_lsn)
                OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'lsn_gap'
    END AS cause,
    row_number() OVER (PARTITION BY instance, db_key ORDER BY id DESC) AS steps_lost
FROM steps
WINDOW in_order AS (PARTITION BY instance, db_key ORDER BY id)
QUALIFY cause IS NOT NULL
