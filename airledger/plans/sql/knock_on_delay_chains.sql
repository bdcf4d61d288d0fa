WITH legs AS (
    SELECT *, row_number() OVER aircraft_day AS leg,
        coalesce(DepDelay > 15 AND lag(DepDelay) OVER aircraft_day > 15 AND lag(ArrDelay) OVER aircraft_day > 15
            AND lag(Dest) OVER aircraft_day = Origin, false) AS inherited
    FROM clean_flights
    WINDOW aircraft_day AS (
        PARTITION BY TailNum, FlightDate
        ORDER BY ScheduledDepTime, Carrier NULLS LAST, FlightNumber NULLS LAST, Origin NULLS LAST, Dest NULLS LAST)
),
rooted AS (
    SELECT *, max(leg) FILTER (NOT inherited) OVER (PARTITION BY TailNum, FlightDate ORDER BY leg) AS root FROM legs
)
SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, TailNum, DepDelay,
    count(*) OVER run - 1 AS knock_on_flights, (sum(DepDelay) OVER run - DepDelay)::BIGINT AS knock_on_minutes
FROM rooted
WINDOW run AS (PARTITION BY TailNum, FlightDate, root)
QUALIFY leg = root AND DepDelay > 15
