SELECT carrier_code, carrier_name
FROM decoded_carriers
WHERE dump = 'raw_carriers_alt' AND length(carrier_code) >= 2
QUALIFY row_number() OVER (PARTITION BY carrier_code ORDER BY length(carrier_name) DESC NULLS LAST, carrier_name) = 1
