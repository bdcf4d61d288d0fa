SELECT * REPLACE (trim(iata, ' ') AS iata)
FROM clean_airports
QUALIFY row_number() OVER (
    PARTITION BY trim(iata, ' ')
    ORDER BY airport NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST,
        latitude NULLS LAST, longitude NULLS LAST) = 1
