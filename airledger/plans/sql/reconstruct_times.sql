SELECT FlightDate, CRSDepTime, CRSArrTime, DepTime, ArrTime,
    ScheduledDepTime, ScheduledArrTime, ActualDepTime, ActualArrTime
FROM decoded_reports
WHERE feed = 'main'
