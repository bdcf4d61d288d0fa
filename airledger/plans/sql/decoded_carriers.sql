WITH dumps AS (
    SELECT 'raw_carriers' AS dump, Code AS raw_code, Description AS raw_name FROM raw_carriers
    UNION ALL SELECT 'raw_carriers_alt', CARRIER, CARRIER_NAME FROM raw_carriers_alt
    UNION ALL SELECT 'raw_carrier_codes', CarrierCode, NULL FROM raw_carrier_codes
)
SELECT *, regexp_replace(raw_code, '[^A-Z0-9]', '', 'g') AS carrier_code,
    CASE WHEN trim(raw_name, ' ') NOT IN ('NULL', 'N/A', '')
         THEN regexp_replace(trim(raw_name, ' '), '[ \x09-\x0D]+', ' ', 'g') END AS carrier_name
FROM dumps
