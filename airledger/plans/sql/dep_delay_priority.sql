SELECT ScheduledDepTime, ActualDepTime, DepDelay, 'DEP_DELAY' AS source FROM decoded_reports WHERE feed = 'partner'
