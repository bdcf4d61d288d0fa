SELECT d::INTEGER + 1 AS DayOfWeek, h::INTEGER AS dep_hour, count(TailNum) AS flights,
    median(DepDelay) AS median_dep_delay, avg((DepDelay > 15)::INTEGER) AS late_share
FROM (SELECT range // 24 AS d, range % 24 AS h FROM range(168))
LEFT JOIN clean_flights ON dayofweek(ScheduledDepTime) = d AND hour(ScheduledDepTime) = h
GROUP BY ALL
