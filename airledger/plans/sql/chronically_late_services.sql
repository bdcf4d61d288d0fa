WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY Carrier, FlightNumber, Origin, Dest ORDER BY FlightDate)
        - row_number() OVER (PARTITION BY Carrier, FlightNumber, Origin, Dest, ArrDelay > 15 ORDER BY FlightDate) AS run
    FROM clean_flights
    WHERE COLUMNS(['Carrier', 'FlightNumber', 'Origin', 'Dest', 'ArrDelay']) IS NOT NULL
)
SELECT Carrier, FlightNumber, Origin, Dest, min(FlightDate) AS first_date, max(FlightDate) AS last_date,
    count(*) AS flights, sum(ArrDelay)::BIGINT AS total_arr_delay
FROM numbered
WHERE ArrDelay > 15
GROUP BY Carrier, FlightNumber, Origin, Dest, run
HAVING count(*) >= 3
