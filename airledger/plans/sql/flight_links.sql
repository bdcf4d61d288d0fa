SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, TailNum, CarrierName, COLUMNS('^Origin.'), COLUMNS('^Dest.'),
    PlaneManufacturer, PlaneModel, AircraftType, YearManufactured
FROM detailed_flights
