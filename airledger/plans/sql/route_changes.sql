WITH served AS (
    SELECT DISTINCT Carrier, Origin, Dest, date_trunc('month', FlightDate)::DATE AS month_start
    FROM network_flights
    WHERE Carrier <> ''
),
months AS (
    SELECT month_start, count(*) AS size, lag(month_start) OVER (ORDER BY month_start) AS earlier,
        coalesce(date_diff('month', earlier, month_start) > 12, true) AS opens_era
    FROM served
    GROUP BY month_start
),
eras AS (
    SELECT *, sum(size) OVER (PARTITION BY era) AS era_size
    FROM (SELECT *, count(*) FILTER (opens_era) OVER (ORDER BY month_start) AS era FROM months)
),
present AS (
    SELECT served.*, month_start = min(month_start) OVER (PARTITION BY Carrier, Origin, Dest, era) AS is_first
    FROM served JOIN eras USING (month_start)
),
previous AS (
    SELECT Carrier, Origin, Dest, eras.month_start, true AS was_served
    FROM served JOIN eras ON earlier = served.month_start AND NOT opens_era
)
SELECT month_start, Carrier, count(is_first) AS routes, count(*) FILTER (is_first) AS opened,
    count(*) FILTER (NOT is_first AND was_served IS NULL) AS resumed, count(*) FILTER (is_first IS NULL) AS dropped,
    max(era_size) < (SELECT max(era_size) FROM eras) AS is_stray
FROM present
FULL JOIN previous USING (Carrier, Origin, Dest, month_start)
JOIN eras USING (month_start)
GROUP BY month_start, Carrier
