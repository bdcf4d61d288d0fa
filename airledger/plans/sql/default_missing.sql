SELECT CarrierCode AS carrier_code, NULL::VARCHAR AS carrier_name FROM raw_carrier_codes
