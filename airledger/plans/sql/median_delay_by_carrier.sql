SELECT Carrier, carrier_name AS CarrierName, count(*) AS flights,
    median(DepDelay) AS median_dep_delay, median(ArrDelay) AS median_arr_delay
FROM clean_flights
LEFT JOIN clean_carriers ON carrier_code = Carrier
GROUP BY ALL
