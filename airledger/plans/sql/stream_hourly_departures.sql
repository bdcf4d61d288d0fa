SELECT Origin, time_bucket(INTERVAL 15 MINUTE, last_updated_ts_utc) - to_minutes(back) AS window_start,
    count(*) AS reports, count(*) FILTER (DepDelay > 15) AS late_reports,
    avg(DepDelay) AS mean_dep_delay, max(DepDelay) AS max_dep_delay
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM status_messages)
WHERE Origin IS NOT NULL AND last_updated_ts_utc IS NOT NULL AND ActualDepTime IS NOT NULL AND ActualArrTime IS NULL
GROUP BY ALL
