SELECT Carrier, carrier_name AS CarrierName, count(*) AS flights, count(*) / sum(count(*)) OVER () AS share
FROM clean_flights
LEFT JOIN clean_carriers ON carrier_code = Carrier
GROUP BY Carrier, carrier_name
