WITH legs AS (
    SELECT *, row_number() OVER rotation AS leg, lag(Dest) OVER rotation AS previous_dest,
        date_diff('second', lag(ScheduledDepTime) OVER rotation, ScheduledDepTime) // 60
            - lag(ScheduledElapsedTime) OVER rotation AS planned_ground_minutes,
        lag(ArrDelay) OVER rotation AS previous_delay
    FROM clean_flights
    WINDOW rotation AS (
        PARTITION BY TailNum
        ORDER BY ScheduledDepTime, Carrier NULLS LAST, FlightNumber NULLS LAST, Origin NULLS LAST, Dest NULLS LAST)
)
SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, TailNum, previous_dest, planned_ground_minutes,
    planned_ground_minutes + DepDelay - previous_delay AS actual_ground_minutes,
    CASE WHEN leg = 1 THEN 'first' WHEN planned_ground_minutes < 0 THEN 'overlap'
         WHEN previous_dest = Origin THEN 'connected' ELSE 'broken' END AS status
FROM legs
