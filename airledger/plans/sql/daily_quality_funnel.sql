WITH delivered AS (
    SELECT FlightDate, Carrier, count(*) AS raw_rows, count(*) FILTER (NOT is_valid) AS rejected_rows
    FROM decoded_reports
    WHERE feed = 'main'
    GROUP BY ALL
)
SELECT d.*, raw_rows - rejected_rows - count(f.TailNum) AS repeat_rows, count(f.TailNum) AS flights,
    count(f.TailNum) - count(f.DepDelay) AS no_dep_delay, count(f.TailNum) - count(f.ArrDelay) AS no_arr_delay
FROM delivered d
LEFT JOIN clean_flights f ON f.FlightDate = d.FlightDate AND f.Carrier IS NOT DISTINCT FROM d.Carrier
GROUP BY d.FlightDate, d.Carrier, raw_rows, rejected_rows
