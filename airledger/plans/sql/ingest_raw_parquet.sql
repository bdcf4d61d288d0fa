WITH layouts AS (
    SELECT 'raw_flights' AS table_name, list(column_name) AS names FROM (DESCRIBE raw_flights)
    UNION ALL SELECT 'raw_airports', list(column_name) FROM (DESCRIBE raw_airports)
    UNION ALL SELECT 'raw_carriers', list(column_name) FROM (DESCRIBE raw_carriers)
    UNION ALL SELECT 'raw_planes', list(column_name) FROM (DESCRIBE raw_planes)
),
positions AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS column_position
    FROM layouts
),
cells AS (
    SELECT 'raw_flights' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_flights)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'raw_airports', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_airports)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'raw_carriers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_carriers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'raw_planes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_planes)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, column_position,
    table_name = 'raw_airports' OR table_name = 'raw_flights' AND column_position = 1
        OR column_name IN ('UniqueCarrier', 'FlightNum', 'TailNum', 'Origin', 'Dest', 'tailnum') AS is_required,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count
FROM positions
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
