SELECT Carrier, Origin, Dest, count(*) AS flights, median(ScheduledElapsedTime) AS median_scheduled_minutes,
    median(ArrDelay::BIGINT - DepDelay) AS median_overrun_minutes,
    avg((ArrDelay <= DepDelay)::INTEGER) AS within_schedule_share
FROM network_flights
WHERE Carrier <> '' AND ScheduledElapsedTime > 0 AND DepDelay IS NOT NULL AND ArrDelay IS NOT NULL
GROUP BY ALL
