SELECT Manufacturer, Model, count(DISTINCT p.TailNum) AS registered_aircraft,
    count(DISTINCT f.TailNum) AS flying_aircraft,
    count(f.TailNum) AS flights, coalesce(sum(Distance), 0)::BIGINT AS total_distance,
    count(DISTINCT (f.TailNum, FlightDate)) FILTER (f.TailNum IS NOT NULL) AS aircraft_days,
    flights / nullif(aircraft_days, 0) AS flights_per_aircraft_day
FROM aircraft_objects p
LEFT JOIN clean_flights f ON f.TailNum = p.TailNum
GROUP BY Manufacturer, Model
