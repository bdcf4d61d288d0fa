SELECT * FROM flights_enriched
