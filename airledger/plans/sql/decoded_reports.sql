-- Every row of the four flight tables, decoded, with its feed and whether it is valid.
WITH feeds AS (
    SELECT 'main' AS feed, * FROM raw_flights
    UNION ALL BY NAME
    SELECT 'updates' AS feed, * FROM raw_flight_updates
    UNION ALL BY NAME
    SELECT 'partner' AS feed, * RENAME (
        FL_DATE AS Year_Month_Day_Micros, Carrier AS UniqueCarrier, FlightNumber AS FlightNum, DEP_DELAY AS DepDelay)
    FROM raw_flights_partner
    UNION ALL BY NAME
    SELECT 'legacy' AS feed, * REPLACE (ArrDelay::VARCHAR AS ArrDelay) RENAME (Carrier AS UniqueCarrier)
    FROM raw_flights_legacy
),
decoded AS (
    SELECT feed, Year_Month_Day_Micros,
        upper(trim(UniqueCarrier, ' ')) AS Carrier,
        FlightNum AS FlightNumber,
        upper(trim(TailNum, ' ')) AS TailNum,
        upper(trim(Origin, ' ')) AS Origin,
        upper(trim(Dest, ' ')) AS Dest,
        Distance, CRSDepTime, DepTime, CRSArrTime, ArrTime,
        CRSElapsedTime AS ScheduledElapsedTime,
        CASE WHEN regexp_full_match(DepDelay, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
             THEN try_cast(regexp_replace(DepDelay, '^ *([+-]?)([0-9]*).*', '\10\2') AS INTEGER) END AS DepDelay,
        CASE WHEN regexp_full_match(ArrDelay, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
             THEN try_cast(regexp_replace(ArrDelay, '^ *([+-]?)([0-9]*).*', '\10\2') AS INTEGER) END AS ArrDelay,
        Remarks, update_id, last_updated_ts_utc,
        make_timestamp(Year_Month_Day_Micros)::DATE AS FlightDate,
        FlightDate + to_seconds(floor(epoch(make_timestamp(CRSDepTime % 86400000000)::TIME))) AS ScheduledDepTime,
        FlightDate + to_seconds(floor(epoch(make_timestamp(CRSArrTime % 86400000000)::TIME))) AS ScheduledArrTime,
        FlightDate + to_seconds(floor(epoch(make_timestamp(DepTime % 86400000000)::TIME))) AS ActualDepTime,
        FlightDate + to_seconds(floor(epoch(make_timestamp(ArrTime % 86400000000)::TIME))) AS ActualArrTime
    FROM feeds
)
SELECT * REPLACE (
        CASE WHEN feed = 'legacy' THEN trunc(date_diff('second', ScheduledDepTime, ActualDepTime) / 60)::INTEGER
             ELSE DepDelay END AS DepDelay),
    coalesce(ScheduledDepTime IS NOT NULL AND TailNum NOT IN ('', 'UNKNOW'), false) AS is_valid
FROM decoded
