SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, TailNum, ScheduledArrTime, ActualArrTime, ArrDelay,
    CarrierName, OriginAirportName, DestAirportName
FROM detailed_flights
WHERE Dest = 'V1X' AND Dest IN (SELECT iata FROM airport_objects)
