-- uses: backup_media_files
WITH RECURSIVE uses AS (
    SELECT DISTINCT instance, storage_host FROM backup_media_files WHERE storage_host IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.storage_host, b.storage_host AS neighbour
    FROM uses a JOIN uses b USING (instance)
), reach AS (
    SELECT instance, storage_host FROM uses
    UNION
    SELECT instance, neighbour FROM reach JOIN neighbours USING (storage_host)
)
SELECT
    r.instance,
    min(u.instance) AS group_id,
    count(DISTINCT u.instance) AS instance_count,
    count(DISTINCT storage_host) AS host_count
FROM reach r JOIN uses u USING (storage_host)
GROUP BY r.instance
