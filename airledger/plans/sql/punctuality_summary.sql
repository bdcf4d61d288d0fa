SELECT date_trunc('month', FlightDate)::DATE AS month_start, Carrier, count(*) AS flights,
    count(*) - count(ActualDepTime) AS not_departed,
    count(*) - count(DepDelay) AS dep_delay_missing, avg(DepDelay) AS mean_dep_delay,
    median(DepDelay) AS median_dep_delay, avg((DepDelay <= 15)::INTEGER) AS dep_on_time_share,
    count(*) - count(ArrDelay) AS arr_delay_missing, avg(ArrDelay) AS mean_arr_delay,
    median(ArrDelay) AS median_arr_delay, avg((ArrDelay <= 15)::INTEGER) AS arr_on_time_share
FROM clean_flights
GROUP BY ALL
