SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, airport AS OriginAirportName
FROM clean_flights
LEFT JOIN clean_airports ON trim(iata, ' ') = Origin
