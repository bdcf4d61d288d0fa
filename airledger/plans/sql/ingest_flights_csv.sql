WITH records AS (
    SELECT line_id, file_name,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){15}') AS well_formed,
        [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM raw_flight_lines
    WHERE line_text <> '' AND line_text <> 'Year_Month_Day_Micros,UniqueCarrier,FlightNum,TailNum,Origin,Dest,Distance,'
        || 'CRSDepTime,DepTime,CRSArrTime,ArrTime,CRSElapsedTime,DepDelay,ArrDelay,Remarks'
),
judged AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN list_bool_and([
            f[i] IN ('', 'NA') OR regexp_full_match(f[i], '[+-]?[0-9]+')
                AND if(i IN (7, 12), try_cast(f[i] AS INTEGER), try_cast(f[i] AS BIGINT)) IS NOT NULL
            FOR i IN [1, 3, 7, 8, 9, 10, 11, 12]]) THEN 'ok'
        ELSE 'bad_number' END AS status
    FROM records
)
SELECT line_id, file_name, status,
    try_cast(v[1] AS BIGINT) AS Year_Month_Day_Micros, v[2] AS UniqueCarrier, try_cast(v[3] AS BIGINT) AS FlightNum,
    v[4] AS TailNum, v[5] AS Origin, v[6] AS Dest, try_cast(v[7] AS INTEGER) AS Distance,
    try_cast(v[8] AS BIGINT) AS CRSDepTime, try_cast(v[9] AS BIGINT) AS DepTime,
    try_cast(v[10] AS BIGINT) AS CRSArrTime, try_cast(v[11] AS BIGINT) AS ArrTime,
    try_cast(v[12] AS INTEGER) AS CRSElapsedTime, v[13] AS DepDelay, v[14] AS ArrDelay, v[15] AS Remarks
FROM (SELECT *, CASE WHEN status = 'ok' THEN [nullif(field, '') FOR field IN f] END AS v FROM judged)
