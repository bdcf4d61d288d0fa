WITH judged AS (
    SELECT 'raw_airports' AS table_name, iata AS raw_key, CASE WHEN iata IS NULL THEN 'no_key' END AS reason
    FROM raw_airports
    UNION ALL
    SELECT dump, raw_code, CASE WHEN raw_code IS NULL THEN 'no_key' WHEN length(carrier_code) < 2 THEN 'short_code' END
    FROM decoded_carriers
    WHERE dump = 'raw_carriers'
    UNION ALL
    SELECT 'raw_planes', tailnum, CASE
        WHEN coalesce(tail, '') = '' THEN 'no_key'
        WHEN built IS NULL THEN 'no_year'
        WHEN built NOT BETWEEN 1900 AND year(current_date) THEN 'year_out_of_range' END
    FROM decoded_planes
)
SELECT *, count(*) AS row_count FROM judged WHERE reason IS NOT NULL GROUP BY ALL
