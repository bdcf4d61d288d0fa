SELECT date_trunc('month', FlightDate)::DATE AS month_start, Dest, count(*) AS flights,
    median(DepDelay) AS median_dep_delay, median(ArrDelay) AS median_arr_delay,
    avg((ArrDelay <= 15)::INTEGER) AS on_time_share
FROM clean_flights
GROUP BY ALL
