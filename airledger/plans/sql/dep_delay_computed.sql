SELECT ScheduledDepTime, ActualDepTime,
    trunc(date_diff('second', ScheduledDepTime, ActualDepTime) / 60)::INTEGER AS DepDelay
FROM decoded_reports
WHERE feed = 'main'
