SELECT Origin, airport AS OriginAirportName, Manufacturer, count(*) AS departures,
    count(DISTINCT TailNum) AS aircraft, count(DISTINCT Model) AS models,
    count(*) / sum(count(*)) OVER (PARTITION BY Origin) AS share
FROM clean_flights
JOIN aircraft_objects USING (TailNum)
JOIN airport_objects ON iata = Origin
GROUP BY Origin, airport, Manufacturer
