SELECT d.Origin, d.FlightDate, d.flights, count(*) AS flights_7d,
    median(f.DepDelay) AS median_dep_delay_7d, avg((f.DepDelay <= 15)::INTEGER) AS on_time_share_7d
FROM (SELECT Origin, FlightDate, count(*) AS flights FROM clean_flights GROUP BY ALL) d
JOIN clean_flights f ON f.Origin = d.Origin AND f.FlightDate BETWEEN d.FlightDate - 6 AND d.FlightDate
GROUP BY ALL
