WITH counts AS (
    SELECT least(Origin, Dest) AS airport_a, greatest(Origin, Dest) AS airport_b, Carrier, count(*) AS n
    FROM network_flights
    WHERE Carrier <> ''
    GROUP BY ALL
)
SELECT airport_a, airport_b, sum(n)::BIGINT AS flights, count(*) AS carriers,
    first(Carrier ORDER BY n DESC, Carrier) AS leader, max(share) AS leader_share, sum(share * share) AS concentration
FROM (SELECT *, n / sum(n) OVER (PARTITION BY airport_a, airport_b) AS share FROM counts)
GROUP BY ALL
