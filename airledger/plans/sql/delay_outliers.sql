WITH centred AS (
    SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, ArrDelay, median(ArrDelay) OVER route AS route_median
    FROM clean_flights
    WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND ArrDelay IS NOT NULL
    WINDOW route AS (PARTITION BY Origin, Dest)
    QUALIFY count(*) OVER route >= 20
),
spread AS (
    SELECT *, greatest(1, median(abs(ArrDelay - route_median)) OVER (PARTITION BY Origin, Dest)) AS route_spread
    FROM centred
)
SELECT *, (ArrDelay - route_median) / route_spread AS score FROM spread WHERE abs(score) > 10
