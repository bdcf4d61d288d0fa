WITH checks AS (
    SELECT *, 'departure' AS measure, DepDelay AS reported_delay,
        date_diff('second', ScheduledDepTime, ActualDepTime) - 60 * DepDelay::BIGINT AS gap
    FROM clean_flights
    UNION ALL
    SELECT *, 'arrival', ArrDelay, date_diff('second', ScheduledArrTime, ActualArrTime) - 60 * ArrDelay::BIGINT
    FROM clean_flights
)
SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, measure, reported_delay,
    (gap - 86400 * ceil(gap / 86400 - 0.5))::INTEGER AS gap_seconds
FROM checks
WHERE abs(gap_seconds) > 60
