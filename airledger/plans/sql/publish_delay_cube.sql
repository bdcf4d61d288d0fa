SELECT date_trunc('month', FlightDate)::DATE AS month_start, Carrier, Origin, Dest, measure, value, count(*) AS weight
FROM clean_flights UNPIVOT INCLUDE NULLS (value FOR measure IN (DepDelay, ArrDelay))
GROUP BY ALL
