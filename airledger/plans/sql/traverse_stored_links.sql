WITH serving AS (
    SELECT 1 AS hop, 'aircraft' AS object_type, TailNum AS object_key, Model AS label, Dest AS source, FlightDate
    FROM clean_flights JOIN aircraft_objects USING (TailNum)
    WHERE Dest = 'V1X' AND Dest IN (SELECT iata FROM airport_objects)
),
visited AS (
    SELECT 2, 'airport', iata, airport, TailNum, FlightDate
    FROM clean_flights JOIN airport_objects ON iata = Dest
    WHERE TailNum IN (SELECT object_key FROM serving)
),
operating AS (
    SELECT 3, 'carrier', carrier_code, carrier_name, Origin, FlightDate
    FROM clean_flights JOIN clean_carriers ON carrier_code = Carrier
    WHERE Origin IN (SELECT iata FROM visited)
)
SELECT hop, object_type, object_key, label, count(*) AS flights, count(DISTINCT source) AS sources,
    min(FlightDate) AS first_date, max(FlightDate) AS last_date
FROM (SELECT * FROM serving UNION ALL SELECT * FROM visited UNION ALL SELECT * FROM operating)
GROUP BY ALL
