SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, TailNum, Manufacturer AS PlaneManufacturer, Model AS PlaneModel
FROM clean_flights
LEFT JOIN clean_planes USING (TailNum)
