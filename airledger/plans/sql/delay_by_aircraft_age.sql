SELECT AircraftType, CASE WHEN age >= 0 THEN (age // 5 * 5)::INTEGER END AS age_from,
    count(*) AS flights, count(DISTINCT TailNum) AS aircraft,
    median(DepDelay) AS median_dep_delay, avg((DepDelay > 15)::INTEGER) AS late_share
FROM (SELECT *, year(FlightDate) - YearManufactured AS age FROM clean_flights JOIN aircraft_objects USING (TailNum))
GROUP BY ALL
