SELECT * FROM raw_airports WHERE iata IS NOT NULL
