WITH RECURSIVE legs AS (
    SELECT FlightDate, Origin, Dest, ScheduledDepTime, ScheduledDepTime + to_minutes(ScheduledElapsedTime) AS landing
    FROM network_flights
    WHERE ScheduledElapsedTime > 0
),
journeys AS (
    SELECT FlightDate, Dest, landing, true AS direct FROM legs WHERE Origin = 'V1X'
    UNION
    SELECT l.FlightDate, l.Dest, l.landing, false
    FROM journeys j
    JOIN legs l
        ON l.FlightDate = j.FlightDate AND l.Origin = j.Dest AND l.ScheduledDepTime >= j.landing + INTERVAL 40 MINUTE
)
SELECT FlightDate, Dest AS airport, min(landing) AS earliest_arrival, bool_or(direct) AS has_direct
FROM journeys
WHERE Dest <> 'V1X'
GROUP BY ALL
