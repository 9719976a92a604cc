-- uses: unrestorable_databases, chain_defects, missing_chain_files, data_loss_exposure
WITH counts AS (
    SELECT
        instance,
        (SELECT count(*) FROM data_loss_exposure a WHERE a.instance = i.instance)
            AS planned_databases,
        (SELECT count(*) FROM unrestorable_databases a WHERE a.instance = i.instance)
            AS unrestorable_count,
        (SELECT count(DISTINCT db_key) FROM chain_defects a WHERE a.instance = i.instance)
            AS defective_count,
        (SELECT count(DISTINCT db_key) FROM missing_chain_files a WHERE a.instance = i.instance)
            AS missing_file_count,
        (SELECT count(*) FROM data_loss_exposure a WHERE a.instance = i.instance AND over_limit)
            AS exposed_count
    FROM instances i
)
SELECT
    *,
    planned_databases > 0
        AND unrestorable_count + defective_count + missing_file_count + exposed_count = 0 AS ready
FROM counts
