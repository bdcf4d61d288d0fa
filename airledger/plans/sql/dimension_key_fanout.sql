WITH repeated AS (
    SELECT 'airport' AS dimension, trim(iata, ' ') AS key_value, count(*) AS row_count,
        count(DISTINCT (airport, city, state, country, latitude, longitude)) AS versions
    FROM clean_airports
    GROUP BY ALL
    UNION ALL
    SELECT 'aircraft', TailNum, count(*), count(DISTINCT (Manufacturer, Model, AircraftType, YearManufactured))
    FROM clean_planes
    GROUP BY ALL
)
SELECT *, CASE dimension
    WHEN 'airport' THEN (SELECT count(*) FROM clean_flights WHERE key_value IN (Origin, Dest))
    ELSE (SELECT count(*) FROM clean_flights WHERE TailNum = key_value) END AS flights
FROM repeated
WHERE row_count > 1
