SELECT * EXCLUDE (feed), feed, (count(*) OVER flight)::INTEGER AS feed_count
FROM feed_flights
WINDOW flight AS (PARTITION BY FlightDate, Carrier, FlightNumber, Origin, Dest)
QUALIFY row_number() OVER (flight ORDER BY list_position(['main', 'partner', 'legacy'], feed)) = 1
