WITH counts AS (
    SELECT date_trunc('month', FlightDate)::DATE AS month_start, Carrier, count(*) AS flights
    FROM clean_flights
    GROUP BY ALL
),
shares AS (
    SELECT *, flights / sum(flights) OVER (PARTITION BY month_start) AS share,
        (rank() OVER (PARTITION BY month_start ORDER BY flights DESC))::INTEGER AS share_rank
    FROM counts
)
SELECT *,
    (SELECT sum(if(p.Carrier IS NOT DISTINCT FROM s.Carrier, p.share, 0)) FROM shares p
     WHERE p.month_start = s.month_start - INTERVAL 1 MONTH) AS share_prior_month,
    (SELECT sum(if(p.Carrier IS NOT DISTINCT FROM s.Carrier, p.share, 0)) FROM shares p
     WHERE p.month_start = s.month_start - INTERVAL 12 MONTH) AS share_prior_year
FROM shares s
