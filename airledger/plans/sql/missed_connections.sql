WITH named AS (
    SELECT * FROM clean_flights WHERE Carrier <> '' AND Origin <> '' AND Dest <> ''
),
pairs AS (
    SELECT i.Dest AS airport, i.Carrier,
        date_diff('second', i.ScheduledDepTime, o.ScheduledDepTime) - 60 * i.ScheduledElapsedTime::BIGINT AS gap,
        CASE
            WHEN i.ActualDepTime IS NULL OR o.ActualDepTime IS NULL THEN 'cancelled'
            WHEN i.ArrDelay IS NULL OR o.DepDelay IS NULL THEN 'undecided'
            WHEN gap + 60 * (o.DepDelay::BIGINT - i.ArrDelay) < 40 * 60 THEN 'missed'
            ELSE 'kept' END AS outcome
    FROM named i
    JOIN named o
        ON o.Carrier = i.Carrier AND o.Origin = i.Dest AND o.Dest <> i.Origin
        AND o.ScheduledDepTime BETWEEN i.ScheduledDepTime + to_minutes(i.ScheduledElapsedTime::BIGINT + 40)
                                   AND i.ScheduledDepTime + to_minutes(i.ScheduledElapsedTime::BIGINT + 180)
    WHERE i.ScheduledElapsedTime > 0
)
SELECT airport, Carrier, count(*) AS connections,
    count(*) FILTER (outcome = 'cancelled') AS cancelled, count(*) FILTER (outcome = 'undecided') AS undecided,
    count(*) FILTER (outcome = 'missed') AS missed, count(*) FILTER (outcome = 'kept') AS kept,
    (cancelled + missed) / nullif(connections - undecided, 0) AS broken_share
FROM pairs
GROUP BY airport, Carrier
