WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY FlightDate, Carrier, FlightNumber ORDER BY ScheduledDepTime, Origin, Dest) AS leg
    FROM network_flights
    WHERE Carrier <> '' AND FlightNumber IS NOT NULL
),
-- Every run of legs that follow on from each other, including the parts of longer runs.
runs AS (
    SELECT FlightDate, Carrier, FlightNumber, leg AS first_leg, leg AS last_leg, ScheduledDepTime, Origin, Dest,
        TailNum, 0::BIGINT AS aircraft_changes, Distance::BIGINT AS total_distance, DepDelay, ArrDelay
    FROM numbered
    UNION ALL
    SELECT FlightDate, Carrier, FlightNumber, first_leg, n.leg, r.ScheduledDepTime, r.Origin, n.Dest,
        n.TailNum, aircraft_changes + (n.TailNum <> r.TailNum)::INTEGER,
        coalesce(total_distance + n.Distance, total_distance, n.Distance), r.DepDelay, n.ArrDelay
    FROM runs r
    JOIN numbered n USING (FlightDate, Carrier, FlightNumber)
    WHERE n.leg = last_leg + 1 AND n.Origin = r.Dest
)
SELECT FlightDate, Carrier, FlightNumber, ScheduledDepTime, Origin, Dest, last_leg - first_leg + 1 AS legs,
    aircraft_changes, total_distance, DepDelay, ArrDelay
FROM runs
QUALIFY legs > 1
    AND last_leg = max(last_leg) OVER (PARTITION BY FlightDate, Carrier, FlightNumber, first_leg)
    AND first_leg = min(first_leg) OVER (PARTITION BY FlightDate, Carrier, FlightNumber, last_leg)
