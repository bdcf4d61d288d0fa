SELECT * FROM raw_carriers WHERE len(regexp_extract_all(Code, '[A-Z0-9]')) >= 2
