SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, airport AS DestAirportName
FROM clean_flights
LEFT JOIN clean_airports ON trim(iata, ' ') = Dest
