SELECT 'carrier' AS link, carrier_code AS code FROM clean_carriers
UNION ALL SELECT 'origin', iata FROM airport_objects
UNION ALL SELECT 'dest', iata FROM airport_objects
UNION ALL SELECT 'aircraft', TailNum FROM aircraft_objects
