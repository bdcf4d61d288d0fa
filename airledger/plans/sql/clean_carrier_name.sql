SELECT raw_name AS carrier_name, carrier_name AS clean_name FROM decoded_carriers WHERE dump = 'raw_carriers'
