WITH keyed AS (
    SELECT *, (FlightDate, Carrier, FlightNumber, Origin, Dest)::VARCHAR AS flight FROM decoded_reports
),
lost AS (
    SELECT *
    FROM keyed
    WHERE feed = 'main' AND ScheduledDepTime IS NOT NULL
        AND flight NOT IN (SELECT flight FROM keyed WHERE feed = 'main' AND is_valid)
    QUALIFY row_number() OVER (
        PARTITION BY flight
        ORDER BY Distance NULLS FIRST, ScheduledDepTime, ActualDepTime NULLS FIRST, ScheduledArrTime NULLS FIRST,
            ActualArrTime NULLS FIRST, DepDelay NULLS FIRST, ArrDelay NULLS FIRST, ScheduledElapsedTime NULLS FIRST) = 1
),
agreed AS (
    SELECT flight, any_value(TailNum) AS tail
    FROM keyed
    WHERE feed <> 'main' AND is_valid
    GROUP BY flight
    HAVING count(DISTINCT TailNum) = 1
)
SELECT FlightDate, Carrier, FlightNumber, tail AS TailNum, Origin, Dest, Distance,
    ScheduledDepTime, ActualDepTime, ScheduledArrTime, ActualArrTime, DepDelay, ArrDelay, ScheduledElapsedTime
FROM lost
JOIN agreed USING (flight)
