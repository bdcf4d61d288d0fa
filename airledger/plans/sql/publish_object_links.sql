SELECT link, code AS object_key, count(FlightDate) AS flights,
    min(FlightDate) AS first_date, max(FlightDate) AS last_date
FROM link_targets
LEFT JOIN link_codes USING (link, code)
GROUP BY ALL
