SELECT iata, airport, latitude, longitude,
    (SELECT count(*) FROM clean_flights WHERE Origin = iata) AS departures,
    (SELECT count(*) FROM clean_flights WHERE Dest = iata) AS arrivals,
    (SELECT median(DepDelay) FROM clean_flights WHERE Origin = iata) AS median_dep_delay,
    (SELECT median(ArrDelay) FROM clean_flights WHERE Dest = iata) AS median_arr_delay
FROM airport_objects
