SELECT ArrDelay AS raw_value, count(*) AS row_count,
    CASE WHEN regexp_full_match(ArrDelay, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
         THEN try_cast(regexp_replace(ArrDelay, '^ *([+-]?)([0-9]*).*', '\10\2') AS INTEGER) END AS value
FROM raw_flights
GROUP BY ArrDelay
