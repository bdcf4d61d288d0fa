WITH days AS (
    SELECT Origin, FlightDate, count(*) AS flights, count(*) FILTER (ActualDepTime IS NULL) AS cancelled,
        count(ActualDepTime) FILTER (DepDelay > 15) AS late
    FROM clean_flights
    WHERE Origin <> ''
    GROUP BY ALL
),
compared AS (
    SELECT d.*, (sum(b.cancelled + b.late) + 1) / (sum(b.flights) + 2) AS usual_share
    FROM days d
    LEFT JOIN days b ON b.Origin = d.Origin AND b.FlightDate BETWEEN d.FlightDate - 28 AND d.FlightDate - 1
    GROUP BY ALL
)
SELECT *, (cancelled + late - flights * usual_share) / sqrt(flights * usual_share * (1 - usual_share)) AS score,
    coalesce(score > 4, false) AS is_abnormal
FROM compared
