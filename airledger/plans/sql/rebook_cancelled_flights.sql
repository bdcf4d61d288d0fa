WITH timed AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, ScheduledDepTime AS leaves, leaves + to_minutes(ScheduledElapsedTime) AS lands
    FROM network_flights
    WHERE ScheduledElapsedTime > 0
),
cancelled AS (SELECT * FROM timed WHERE ActualDepTime IS NULL),
flown AS (SELECT * FROM timed WHERE ActualDepTime IS NOT NULL),
first_legs AS MATERIALIZED (
    SELECT c.id, c.Dest, c.leaves + INTERVAL 24 HOUR AS latest, f.Dest AS stop, f.lands
    FROM cancelled c
    JOIN flown f ON f.Origin = c.Origin AND f.leaves BETWEEN c.leaves AND c.leaves + INTERVAL 24 HOUR
),
offers AS (
    SELECT id, 1 AS legs, NULL::VARCHAR AS via, lands AS new_arrival FROM first_legs WHERE stop = Dest
    UNION ALL
    SELECT a.id, 2, stop, b.lands
    FROM first_legs a
    JOIN flown b ON b.Origin = stop AND b.Dest = a.Dest AND b.leaves BETWEEN a.lands + INTERVAL 40 MINUTE AND latest
)
SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, legs, via, new_arrival,
    floor(date_diff('second', lands, new_arrival) / 60)::BIGINT AS minutes_lost
FROM cancelled
LEFT JOIN offers USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY new_arrival, legs, via) = 1
