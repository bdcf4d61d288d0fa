WITH spans AS (
    SELECT s.Origin, date_trunc('month', peak_start)::DATE AS month_start, peak_start,
        count(*) AS departures, avg(DepDelay) AS mean_dep_delay
    FROM (SELECT DISTINCT Origin, ScheduledDepTime AS peak_start FROM clean_flights) s
    JOIN clean_flights f
        ON f.Origin = s.Origin AND ScheduledDepTime >= peak_start AND ScheduledDepTime < peak_start + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT *
FROM spans
QUALIFY row_number() OVER (PARTITION BY Origin, month_start ORDER BY departures DESC, peak_start) = 1
