SELECT Year_Month_Day_Micros, Carrier, FlightNumber, TailNum, Origin, Dest, Distance,
    CRSDepTime, DepTime, CRSArrTime, ArrTime, ScheduledElapsedTime, DepDelay, ArrDelay, Remarks,
    FlightDate, year(FlightDate)::INTEGER AS Year, month(FlightDate)::INTEGER AS Month,
    day(FlightDate)::INTEGER AS DayOfMonth, dayofweek(FlightDate)::INTEGER + 1 AS DayOfWeek,
    ScheduledDepTime, ScheduledArrTime, ActualDepTime, ActualArrTime
FROM decoded_reports
WHERE feed = 'main' AND is_valid
