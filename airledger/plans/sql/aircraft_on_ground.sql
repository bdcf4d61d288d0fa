WITH stays AS (
    SELECT Origin AS airport, ScheduledDepTime AS leaves,
        lag(CASE WHEN ScheduledElapsedTime > 0 THEN ScheduledDepTime + to_minutes(ScheduledElapsedTime) END)
            OVER rotation AS lands
    FROM clean_flights
    WINDOW rotation AS (
        PARTITION BY TailNum
        ORDER BY ScheduledDepTime, Carrier NULLS LAST, FlightNumber NULLS LAST, Origin NULLS LAST, Dest NULLS LAST)
    QUALIFY Origin <> '' AND lag(Dest) OVER rotation = Origin AND lands < leaves
),
movements AS (
    SELECT airport, lands AS instant FROM stays UNION SELECT airport, leaves FROM stays
    UNION
    SELECT airport, FlightDate::TIMESTAMP
    FROM stays
    JOIN (SELECT DISTINCT FlightDate FROM clean_flights) ON lands < FlightDate AND FlightDate < leaves
),
-- The aircraft are counted at every movement, on the feed's dates in between, and at both ends of those days.
probes AS (
    SELECT DISTINCT airport, instant::DATE AS day,
        unnest([instant, day::TIMESTAMP, day + INTERVAL 1 DAY - INTERVAL 1 SECOND]) AS instant
    FROM movements
),
counted AS (
    SELECT p.airport, day, instant, count(lands) AS parked
    FROM probes p
    LEFT JOIN stays s ON s.airport = p.airport AND lands <= instant AND instant < leaves
    GROUP BY ALL
)
SELECT airport, day, max(parked) AS peak_aircraft, arg_max(parked, instant) AS overnight_aircraft
FROM counted
GROUP BY ALL
