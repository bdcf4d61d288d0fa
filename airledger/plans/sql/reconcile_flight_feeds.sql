WITH pairs AS (
    SELECT date_trunc('month', coalesce(m.FlightDate, p.FlightDate))::DATE AS month_start,
        coalesce(m.Carrier, p.Carrier) AS Carrier,
        CASE WHEN p.TailNum IS NULL THEN 'main' WHEN m.TailNum IS NULL THEN 'partner' ELSE 'both' END AS found_in,
        m.TailNum IS DISTINCT FROM p.TailNum AS tail,
        m.DepDelay IS DISTINCT FROM p.DepDelay AS dep,
        m.ArrDelay IS DISTINCT FROM p.ArrDelay AS arr
    FROM clean_flights m
    FULL JOIN clean_flights_delay_alias p
        ON (m.FlightDate, m.Carrier, m.FlightNumber, m.Origin, m.Dest)
        IS NOT DISTINCT FROM (p.FlightDate, p.Carrier, p.FlightNumber, p.Origin, p.Dest)
)
SELECT month_start, Carrier,
    count(*) FILTER (found_in = 'main') AS only_main,
    count(*) FILTER (found_in = 'partner') AS only_partner,
    count(*) FILTER (found_in = 'both') AS in_both,
    count(*) FILTER (found_in = 'both' AND NOT (tail OR dep OR arr)) AS agreeing,
    count(*) FILTER (found_in = 'both' AND tail) AS tail_differs,
    count(*) FILTER (found_in = 'both' AND dep) AS dep_delay_differs,
    count(*) FILTER (found_in = 'both' AND arr) AS arr_delay_differs
FROM pairs
GROUP BY ALL
