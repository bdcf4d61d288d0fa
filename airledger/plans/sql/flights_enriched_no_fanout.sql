SELECT FlightDate, Carrier, FlightNumber, TailNum, Origin, Dest, Distance,
    ScheduledDepTime, ActualDepTime, ScheduledArrTime, ActualArrTime, DepDelay, ArrDelay, ScheduledElapsedTime,
    CarrierName, OriginAirportName, DestAirportName, PlaneManufacturer, PlaneModel
FROM detailed_flights
