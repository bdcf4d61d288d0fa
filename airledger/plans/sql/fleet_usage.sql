WITH paused AS (
    SELECT *, nullif(FlightDate - lag(FlightDate) OVER (PARTITION BY TailNum ORDER BY FlightDate), 0) - 1 AS idle
    FROM clean_flights
)
SELECT TailNum, TailNum IN (SELECT TailNum FROM clean_planes) AS is_registered, count(FlightDate) AS flights,
    coalesce(sum(Distance), 0)::BIGINT AS total_distance,
    coalesce(sum(ScheduledElapsedTime), 0)::BIGINT AS scheduled_minutes,
    count(DISTINCT FlightDate) AS active_days, min(FlightDate) AS first_date, max(FlightDate) AS last_date,
    max(idle)::INTEGER AS longest_idle_days
FROM (SELECT TailNum FROM clean_flights UNION SELECT TailNum FROM clean_planes)
LEFT JOIN paused USING (TailNum)
GROUP BY TailNum
