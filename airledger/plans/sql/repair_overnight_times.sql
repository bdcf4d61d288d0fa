WITH scheduled AS (
    SELECT *, ScheduledArrTime + to_days((ScheduledArrTime < ScheduledDepTime)::INTEGER) AS arrival FROM clean_flights
),
shifts AS (
    SELECT *,
        floor((epoch(ScheduledDepTime) + 60e0 * coalesce(DepDelay, 0) - epoch(ActualDepTime)) / 86400 + 0.5)
            AS dep_days,
        floor((epoch(arrival) + 60e0 * coalesce(ArrDelay, DepDelay, 0) - epoch(ActualArrTime)) / 86400 + 0.5)
            AS arr_days
    FROM scheduled
)
SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, ScheduledDepTime,
    ActualDepTime + to_days(dep_days::INTEGER) AS ActualDepTime,
    arrival AS ScheduledArrTime,
    ActualArrTime + to_days(coalesce(arr_days, 0)::INTEGER) AS ActualArrTime,
    coalesce(arrival <> shifts.ScheduledArrTime OR dep_days <> 0 OR arr_days <> 0, false) AS was_repaired
FROM shifts
