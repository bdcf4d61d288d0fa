WITH clocks AS (
    SELECT *, date_diff('second', ScheduledDepTime, ActualDepTime) AS dep,
        date_diff('second', ScheduledArrTime, ActualArrTime) AS arr
    FROM clean_flights
)
SELECT FlightDate, Carrier, FlightNumber, Origin, Dest,
    coalesce(DepDelay, trunc((dep - 86400 * ceil(dep / 86400 - 0.5)) / 60)::INTEGER) AS DepDelay,
    CASE WHEN DepDelay IS NOT NULL THEN 'reported' WHEN dep IS NOT NULL THEN 'computed'
         ELSE 'missing' END AS dep_source,
    coalesce(ArrDelay, trunc((arr - 86400 * ceil(arr / 86400 - 0.5)) / 60)::INTEGER) AS ArrDelay,
    CASE WHEN ArrDelay IS NOT NULL THEN 'reported' WHEN arr IS NOT NULL THEN 'computed' ELSE 'missing' END AS arr_source
FROM clocks
