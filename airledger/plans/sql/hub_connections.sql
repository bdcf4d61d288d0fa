WITH named AS (
    SELECT * FROM clean_flights WHERE Carrier <> '' AND Origin <> '' AND Dest <> ''
),
inbound AS (
    SELECT i.Dest AS airport, i.Carrier, count(o.TailNum) AS onward
    FROM named i
    LEFT JOIN named o
        ON o.Carrier = i.Carrier AND o.Origin = i.Dest AND o.Dest <> i.Origin
        AND o.ScheduledDepTime BETWEEN i.ScheduledDepTime + to_minutes(i.ScheduledElapsedTime::BIGINT + 40)
                                   AND i.ScheduledDepTime + to_minutes(i.ScheduledElapsedTime::BIGINT + 180)
    WHERE i.ScheduledElapsedTime > 0
    GROUP BY i.FlightDate, i.Carrier, i.FlightNumber, i.Origin, i.Dest
)
SELECT airport, Carrier, count(*) AS inbound_flights, count(*) FILTER (onward > 0) AS connected_inbound,
    sum(onward)::BIGINT AS connections
FROM inbound
GROUP BY ALL
