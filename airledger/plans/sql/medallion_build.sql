SELECT 'clean_airports' AS dataset, (SELECT count(*) FROM raw_airports) AS rows_in, count(*) AS rows_out,
    count(DISTINCT iata) AS distinct_keys
FROM clean_airports
UNION ALL
SELECT 'clean_carriers', (SELECT count(*) FROM raw_carriers), count(*), count(DISTINCT carrier_code) FROM clean_carriers
UNION ALL
SELECT 'clean_planes', (SELECT count(*) FROM raw_planes), count(*), count(DISTINCT TailNum) FROM clean_planes
UNION ALL
SELECT 'clean_flights', (SELECT count(*) FROM raw_flights), count(*),
    count(DISTINCT (FlightDate, Carrier, FlightNumber, Origin, Dest))
FROM clean_flights
UNION ALL
SELECT 'flights_enriched', (SELECT count(*) FROM clean_flights), count(*),
    count(DISTINCT (FlightDate, Carrier, FlightNumber, Origin, Dest))
FROM flights_enriched
