SELECT link, code, count(*) AS flights, min(FlightDate) AS first_date, max(FlightDate) AS last_date
FROM link_codes
ANTI JOIN link_targets USING (link, code)
GROUP BY ALL
