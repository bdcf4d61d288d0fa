SELECT Origin, Dest, count(*) AS estimated_flights, (sum(count(*)) OVER ())::BIGINT AS total_flights
FROM clean_flights
WHERE Origin IS NOT NULL AND Dest IS NOT NULL
GROUP BY Origin, Dest
QUALIFY 1000 * count(*) >= total_flights
