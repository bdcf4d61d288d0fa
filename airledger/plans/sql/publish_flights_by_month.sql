SELECT year(FlightDate)::INTEGER AS Year, month(FlightDate)::INTEGER AS Month, count(*) AS row_count,
    min(FlightDate) AS first_date, max(FlightDate) AS last_date, sum(Distance)::BIGINT AS total_distance
FROM flights_enriched
GROUP BY ALL
