WITH days AS (
    SELECT TailNum, FlightDate, first(Carrier ORDER BY flights DESC, Carrier) AS Carrier, sum(flights) AS flights
    FROM (SELECT TailNum, FlightDate, Carrier, count(*) AS flights FROM clean_flights WHERE Carrier <> '' GROUP BY ALL)
    GROUP BY TailNum, FlightDate
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY TailNum ORDER BY FlightDate)
        - row_number() OVER (PARTITION BY TailNum, Carrier ORDER BY FlightDate) AS run
    FROM days
)
SELECT TailNum, row_number() OVER (PARTITION BY TailNum ORDER BY min(FlightDate)) AS spell, Carrier,
    min(FlightDate) AS first_date, max(FlightDate) AS last_date, count(*) AS active_days,
    sum(flights)::BIGINT AS flights
FROM runs
GROUP BY TailNum, Carrier, run
