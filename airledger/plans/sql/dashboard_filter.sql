SELECT *
FROM flights_enriched
WHERE Carrier IN ('Q7', 'X2') AND Origin = 'V1X' AND FlightDate BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'
