SELECT *
FROM detailed_flights
WHERE ArrDelay IS NOT NULL
ORDER BY ArrDelay DESC, FlightDate, Carrier NULLS LAST, FlightNumber NULLS LAST, Origin NULLS LAST, Dest NULLS LAST
LIMIT 1
