SELECT *, CASE
    WHEN Year_Month_Day_Micros IS NULL THEN 'no_date'
    WHEN CRSDepTime IS NULL THEN 'no_scheduled_departure'
    WHEN coalesce(trim(TailNum, ' '), '') = '' THEN 'no_tail'
    WHEN upper(trim(TailNum, ' ')) = 'UNKNOW' THEN 'placeholder_tail' END AS reason
FROM raw_flights
WHERE reason IS NOT NULL
