WITH RECURSIVE routes AS (
    SELECT DISTINCT Origin, Dest FROM network_flights
),
airports AS (
    SELECT Origin AS airport FROM routes UNION SELECT Dest FROM routes
),
walks AS (
    SELECT 'V1X' AS airport, 0 AS legs
    UNION
    SELECT Dest, legs + 1 FROM walks JOIN routes ON Origin = airport WHERE legs < (SELECT count(*) FROM airports)
),
shortest AS (
    SELECT airport, min(legs) AS legs FROM airports LEFT JOIN walks USING (airport) GROUP BY airport
)
SELECT *, (
    SELECT min(Origin) FROM routes JOIN shortest p ON p.airport = Origin WHERE Dest = s.airport AND p.legs = s.legs - 1
) AS previous_airport
FROM shortest s
