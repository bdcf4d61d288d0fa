SELECT FlightDate, Carrier, FlightNumber, Origin, Dest,
    CASE WHEN ActualArrTime IS NOT NULL THEN 'arrived' WHEN ActualDepTime IS NOT NULL THEN 'departed'
         ELSE 'scheduled' END AS status,
    TailNum, DepDelay, ArrDelay, update_id, last_updated_ts_utc, count(*) OVER flight AS messages
FROM status_messages
WINDOW flight AS (PARTITION BY FlightDate, Carrier, FlightNumber, Origin, Dest)
QUALIFY row_number() OVER (flight ORDER BY last_updated_ts_utc DESC NULLS LAST, update_id DESC) = 1
