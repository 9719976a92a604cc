-- uses: restore_time_estimate
WITH RECURSIVE placed AS (
    SELECT *, [0, 0, 0, 0]::BIGINT[] AS free_at FROM restore_time_estimate WHERE slowest_rank = 1
    UNION ALL
    SELECT e.*, list_transform(
        p.free_at,
        lambda t, i: t + if(i = list_position(p.free_at, list_min(p.free_at)), p.restore_ms, 0)
    )
    FROM placed p
    JOIN restore_time_estimate e ON e.instance = p.instance AND e.slowest_rank = p.slowest_rank + 1
)
SELECT
    instance, db_key,
    list_position(free_at, list_min(free_at)) AS lane,
    list_min(free_at) AS start_ms,
    start_ms + restore_ms AS finish_ms
FROM placed
