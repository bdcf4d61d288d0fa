SELECT carrier_code, first(carrier_name ORDER BY length(carrier_name) DESC NULLS LAST, carrier_name) AS carrier_name,
    count(DISTINCT dump)::INTEGER AS dumps
FROM decoded_carriers
WHERE length(carrier_code) >= 2
GROUP BY carrier_code
