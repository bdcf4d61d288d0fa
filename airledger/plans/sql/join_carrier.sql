SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, carrier_name AS CarrierName
FROM clean_flights
LEFT JOIN clean_carriers ON carrier_code = Carrier
