SELECT Carrier, CarrierName AS old_name, carrier_name AS new_name, count(*) AS row_count
FROM flights_enriched
LEFT JOIN harmonise_carrier_dumps ON carrier_code = Carrier
WHERE CarrierName IS DISTINCT FROM carrier_name
GROUP BY ALL
