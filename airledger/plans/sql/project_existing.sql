SELECT FlightDate, Carrier, FlightNumber, TailNum, Origin, Dest,
    ScheduledDepTime, ActualDepTime, ScheduledArrTime, ActualArrTime, DepDelay, ArrDelay
FROM decoded_reports
WHERE feed = 'legacy' AND is_valid
