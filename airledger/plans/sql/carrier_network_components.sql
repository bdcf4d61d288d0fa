WITH RECURSIVE routes AS (
    SELECT Carrier, Origin, Dest FROM network_flights WHERE Carrier <> ''
    UNION
    SELECT Carrier, Dest, Origin FROM network_flights WHERE Carrier <> ''
),
reach AS (
    SELECT Carrier, Origin AS airport, Origin AS other FROM routes
    UNION
    SELECT r.Carrier, r.airport, Dest FROM reach r JOIN routes ON routes.Carrier = r.Carrier AND Origin = r.other
),
members AS (
    SELECT Carrier, airport, min(other) AS network, count(*) AS network_airports FROM reach GROUP BY ALL
),
traffic AS (
    SELECT m.Carrier, network, count(*) AS network_flights
    FROM members m
    JOIN network_flights f ON f.Carrier = m.Carrier AND Origin = airport
    GROUP BY ALL
)
SELECT * FROM members JOIN traffic USING (Carrier, network)
