SELECT upper(iata) AS iata, airport, city, state, country, lat AS latitude, "long" AS longitude
FROM raw_airports
WHERE iata IS NOT NULL
