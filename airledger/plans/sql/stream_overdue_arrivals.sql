WITH progress AS (
    SELECT FlightDate, Carrier, FlightNumber, Origin, Dest,
        min(last_updated_ts_utc) FILTER (ActualDepTime IS NOT NULL) AS departure_reported,
        min(last_updated_ts_utc) FILTER (ActualArrTime IS NOT NULL) AS arrival_reported
    FROM status_messages
    GROUP BY ALL
)
SELECT *
FROM progress
WHERE departure_reported + INTERVAL 12 HOUR < (SELECT max(last_updated_ts_utc) FROM status_messages)
    AND (arrival_reported IS NULL OR arrival_reported > departure_reported + INTERVAL 12 HOUR)
