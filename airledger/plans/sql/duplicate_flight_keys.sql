SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, count(*) AS row_count,
    count(DISTINCT (TailNum, Distance, ScheduledDepTime, ActualDepTime, ScheduledArrTime, ActualArrTime,
        DepDelay, ArrDelay, ScheduledElapsedTime)) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [TailNum]) > 1 THEN 'TailNum' END,
        CASE WHEN count(DISTINCT [Distance]) > 1 THEN 'Distance' END,
        CASE WHEN count(DISTINCT [ScheduledDepTime]) > 1 THEN 'ScheduledDepTime' END,
        CASE WHEN count(DISTINCT [ActualDepTime]) > 1 THEN 'ActualDepTime' END,
        CASE WHEN count(DISTINCT [ScheduledArrTime]) > 1 THEN 'ScheduledArrTime' END,
        CASE WHEN count(DISTINCT [ActualArrTime]) > 1 THEN 'ActualArrTime' END,
        CASE WHEN count(DISTINCT [DepDelay]) > 1 THEN 'DepDelay' END,
        CASE WHEN count(DISTINCT [ArrDelay]) > 1 THEN 'ArrDelay' END,
        CASE WHEN count(DISTINCT [ScheduledElapsedTime]) > 1 THEN 'ScheduledElapsedTime' END
    ) AS conflicting_columns
FROM clean_flights_logic
GROUP BY FlightDate, Carrier, FlightNumber, Origin, Dest
HAVING count(*) > 1
