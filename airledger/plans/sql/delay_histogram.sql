WITH buckets AS (
    SELECT Carrier, 15 * floor(ArrDelay / 15)::BIGINT AS delay_from, count(*) AS flights
    FROM clean_flights
    WHERE ArrDelay IS NOT NULL
    GROUP BY ALL
)
SELECT *, flights / sum(flights) OVER own AS share,
    sum(flights) OVER (own ORDER BY delay_from) / sum(flights) OVER own AS cumulative_share
FROM buckets
WINDOW own AS (PARTITION BY Carrier)
