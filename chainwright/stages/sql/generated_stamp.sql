SELECT
    instance, run_ts,
    replace(strftime(run_ts, '%b %d %Y %I:%M:%S:%g%p'), ' 0', '  ') AS stamp
FROM runs
