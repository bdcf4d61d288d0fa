SELECT * FROM raw_flights
