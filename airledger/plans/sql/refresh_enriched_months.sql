WITH rebuilt AS (
    SELECT year(FlightDate)::INTEGER AS Year, month(FlightDate)::INTEGER AS Month,
        count(update_id) > 0 AS was_rewritten, count(*) AS rows_after,
        sum(DepDelay)::BIGINT AS total_dep_delay, sum(ArrDelay)::BIGINT AS total_arr_delay
    FROM upsert_flight_updates f
    LEFT JOIN clean_airports o ON trim(o.iata, ' ') = f.Origin
    LEFT JOIN clean_airports d ON trim(d.iata, ' ') = f.Dest
    LEFT JOIN clean_planes p ON p.TailNum = f.TailNum
    GROUP BY ALL
)
SELECT Year, Month, was_rewritten, coalesce(row_count, 0) AS rows_before, rows_after, total_dep_delay, total_arr_delay
FROM rebuilt
LEFT JOIN publish_flights_by_month USING (Year, Month)
