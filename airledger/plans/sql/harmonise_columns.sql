SELECT * RENAME (UniqueCarrier AS Carrier, FlightNum AS FlightNumber, CRSElapsedTime AS ScheduledElapsedTime)
FROM raw_flights
