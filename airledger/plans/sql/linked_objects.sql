WITH departures AS (
    SELECT * FROM clean_flights WHERE Origin = 'V1X' AND Origin IN (SELECT iata FROM airport_objects)
),
onward AS (
    SELECT 'carrier' AS link, Carrier AS code, FlightDate FROM departures
    UNION ALL SELECT 'dest', Dest, FlightDate FROM departures
    UNION ALL SELECT 'aircraft', TailNum, FlightDate FROM departures
)
SELECT link, code AS object_key, count(*) AS flights, min(FlightDate) AS first_date, max(FlightDate) AS last_date
FROM onward
SEMI JOIN link_targets USING (link, code)
GROUP BY ALL
