SELECT Origin, Dest, count(*) AS flights, count(DepDelay) AS dep_delay_count, count(ArrDelay) AS arr_delay_count,
    median(DepDelay) AS median_dep_delay, median(ArrDelay) AS median_arr_delay
FROM clean_flights
GROUP BY ALL
