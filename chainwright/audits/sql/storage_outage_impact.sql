-- uses: chain_steps, backup_media_files
WITH losses AS (
    SELECT
        storage_host, instance, db_key,
        count(DISTINCT id) AS steps_on_host, min(id) AS first_lost_id
    FROM chain_steps JOIN backup_media_files USING (instance, id)
    GROUP BY ALL
)
SELECT
    storage_host, instance, db_key, count(*) AS step_count, steps_on_host, first_lost_id,
    count(*) FILTER (id < first_lost_id) AS usable_steps
FROM losses JOIN chain_steps USING (instance, db_key)
GROUP BY ALL
