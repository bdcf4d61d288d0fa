SELECT FlightDate, year(FlightDate)::INTEGER AS Year, month(FlightDate)::INTEGER AS Month,
    day(FlightDate)::INTEGER AS DayOfMonth, dayofweek(FlightDate)::INTEGER + 1 AS DayOfWeek
FROM decoded_reports
WHERE feed = 'main'
