-- uses: written_scripts, chain_history, lost_backups
SELECT
    instance, job_id, started_at, finished_at, output_path,
    count(*) AS lost_backups,
    count(*) FILTER (backup_type = 'Full') AS lost_fulls
FROM chain_history JOIN lost_backups USING (instance, id) JOIN written_scripts USING (instance)
WHERE valid_from <= finished_at AND finished_at < coalesce(valid_to, 'infinity')
GROUP BY instance, job_id, started_at, finished_at, output_path
