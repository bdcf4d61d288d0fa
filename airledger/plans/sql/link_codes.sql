SELECT 'carrier' AS link, Carrier AS code, FlightDate FROM clean_flights
UNION ALL SELECT 'origin', Origin, FlightDate FROM clean_flights
UNION ALL SELECT 'dest', Dest, FlightDate FROM clean_flights
UNION ALL SELECT 'aircraft', TailNum, FlightDate FROM clean_flights
