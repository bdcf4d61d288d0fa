-- Each valid status message once.
SELECT DISTINCT FlightDate, Carrier, FlightNumber, TailNum, Origin, Dest, Distance,
    ScheduledDepTime, ActualDepTime, ScheduledArrTime, ActualArrTime, DepDelay, ArrDelay, ScheduledElapsedTime,
    update_id, last_updated_ts_utc
FROM decoded_reports
WHERE feed = 'updates' AND is_valid
