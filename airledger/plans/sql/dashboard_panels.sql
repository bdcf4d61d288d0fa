WITH selected AS (
    SELECT 'all' AS selection, * FROM clean_flights
    UNION ALL
    SELECT 'outbound', * FROM clean_flights
    WHERE Carrier IN ('Q7', 'X2') AND Origin = 'V1X' AND FlightDate BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'
    UNION ALL
    SELECT 'inbound', * FROM clean_flights WHERE Dest = 'V1X' AND FlightDate >= DATE '2024-07-01'
),
shown AS (
    SELECT *, CASE panel WHEN 'carrier' THEN Carrier WHEN 'origin' THEN Origin WHEN 'dest' THEN Dest END AS code,
        CASE panel WHEN 'month' THEN date_trunc('month', FlightDate)::DATE END AS month_start
    FROM (SELECT *, unnest(['total', 'carrier', 'origin', 'dest', 'month']) AS panel FROM selected)
)
SELECT selection, panel, code, month_start, any_value(if(panel = 'carrier', carrier_name, airport)) AS label,
    count(*) AS flights, count(DISTINCT TailNum) AS aircraft,
    count(*) / sum(count(*)) OVER (PARTITION BY selection, panel) AS share,
    count(*) - count(ActualDepTime) AS not_departed,
    median(DepDelay) AS median_dep_delay, median(ArrDelay) AS median_arr_delay,
    avg((DepDelay <= 15)::INT) AS dep_on_time_share, avg((ArrDelay <= 15)::INT) AS arr_on_time_share
FROM shown
LEFT JOIN clean_carriers ON carrier_code = code
LEFT JOIN airport_objects ON iata = code
GROUP BY selection, panel, code, month_start
