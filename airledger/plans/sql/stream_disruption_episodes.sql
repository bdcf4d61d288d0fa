WITH late AS (
    SELECT *, last_updated_ts_utc AS sent,
        lag(last_updated_ts_utc) OVER (PARTITION BY Origin ORDER BY last_updated_ts_utc) AS sent_before
    FROM status_messages
    WHERE Origin IS NOT NULL AND last_updated_ts_utc IS NOT NULL AND DepDelay > 15
),
numbered AS (
    SELECT *, count(*) FILTER (sent > sent_before + INTERVAL 2 HOUR) OVER (PARTITION BY Origin ORDER BY sent) AS episode
    FROM late
)
SELECT Origin, min(sent) AS first_report, max(sent) AS last_report, count(*) AS messages,
    count(DISTINCT (FlightDate, Carrier, FlightNumber, Origin, Dest)) AS flights, max(DepDelay) AS max_dep_delay
FROM numbered
GROUP BY Origin, episode
