SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, update_id,
    CASE WHEN ActualArrTime IS NOT NULL THEN 'arrived' WHEN ActualDepTime IS NOT NULL THEN 'departed'
         ELSE 'scheduled' END AS status,
    TailNum, DepDelay, ArrDelay, last_updated_ts_utc AS valid_from,
    lead(last_updated_ts_utc) OVER (
        PARTITION BY FlightDate, Carrier, FlightNumber, Origin, Dest
        ORDER BY last_updated_ts_utc, update_id) AS valid_to
FROM status_messages
WHERE last_updated_ts_utc IS NOT NULL
