WITH routes AS (
    SELECT Origin, Dest, median(Distance) AS miles FROM network_flights WHERE Distance > 0 GROUP BY ALL
),
ends AS (
    SELECT Origin AS iata, Dest AS other, miles FROM routes UNION ALL SELECT Dest, Origin, miles FROM routes
),
places AS (
    SELECT iata, latitude, longitude, coalesce(abs(latitude) <= 180 AND abs(longitude) <= 180, false) AS located
    FROM airport_objects
),
-- Distances here come from the spherical law of cosines.
checked AS (
    SELECT a.*, [
        a.located AND greatest(0.1 * miles, 5) >= abs(miles - 3958.8 * acos(greatest(-1, least(1,
            sin(radians(p[1])) * sin(radians(b.latitude))
            + cos(radians(p[1])) * cos(radians(b.latitude)) * cos(radians(p[2] - b.longitude))))))
        FOR p IN [[a.latitude, a.longitude], [a.longitude, a.latitude]]] AS fits
    FROM ends
    JOIN places a USING (iata)
    JOIN places b ON b.iata = other AND b.located
)
SELECT iata, latitude, longitude, count(*) AS routes,
    count(*) FILTER (fits[1]) AS fitting_routes, count(*) FILTER (fits[2]) AS fitting_if_swapped,
    CASE WHEN NOT located THEN 'no_position' WHEN fitting_routes > count(*) / 2 THEN 'confirmed'
         WHEN fitting_if_swapped > count(*) / 2 THEN 'swapped' ELSE 'contradicted' END AS verdict
FROM checked
GROUP BY iata, latitude, longitude, located
