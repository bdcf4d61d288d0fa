WITH levels AS (
    SELECT 3 - bit_count(grouping(Carrier, Origin, Dest))::INTEGER AS depth, Carrier, Origin, Dest,
        count(*) AS flights, count(DISTINCT TailNum) AS aircraft,
        median(DepDelay) AS median_dep_delay, median(ArrDelay) AS median_arr_delay,
        avg((ArrDelay <= 15)::INTEGER) AS on_time_share
    FROM clean_flights
    WHERE year(FlightDate) = 2024
    GROUP BY ROLLUP (Carrier, Origin, Dest)
    HAVING count(*) > 0
)
SELECT g.depth, g.Carrier, g.Origin, g.Dest, g.flights, g.flights / coalesce(p.flights, g.flights) AS share_of_parent,
    g.aircraft, g.median_dep_delay, g.median_arr_delay, g.on_time_share
FROM levels g
LEFT JOIN levels p
    ON p.depth = g.depth - 1
    AND (p.depth < 1 OR p.Carrier IS NOT DISTINCT FROM g.Carrier)
    AND (p.depth < 2 OR p.Origin IS NOT DISTINCT FROM g.Origin)
