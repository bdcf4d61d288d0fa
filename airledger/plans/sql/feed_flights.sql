-- The surviving report of each flight in each of the three feeds.
SELECT feed, FlightDate, Carrier, FlightNumber, TailNum, Origin, Dest, Distance,
    ScheduledDepTime, ActualDepTime, ScheduledArrTime, ActualArrTime, DepDelay, ArrDelay, ScheduledElapsedTime
FROM decoded_reports
WHERE is_valid AND feed <> 'updates'
QUALIFY row_number() OVER (
    PARTITION BY feed, FlightDate, Carrier, FlightNumber, Origin, Dest
    ORDER BY TailNum, Distance NULLS FIRST, ScheduledDepTime, ActualDepTime NULLS FIRST,
        ScheduledArrTime NULLS FIRST, ActualArrTime NULLS FIRST, DepDelay NULLS FIRST, ArrDelay NULLS FIRST,
        ScheduledElapsedTime NULLS FIRST) = 1
