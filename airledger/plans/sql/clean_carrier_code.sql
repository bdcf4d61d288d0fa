SELECT raw_code AS carrier_code, carrier_code AS clean_code FROM decoded_carriers WHERE dump = 'raw_carriers'
