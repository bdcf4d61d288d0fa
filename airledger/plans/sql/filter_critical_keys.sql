SELECT *
FROM raw_flights
WHERE Year_Month_Day_Micros IS NOT NULL AND CRSDepTime IS NOT NULL AND upper(trim(TailNum, ' ')) NOT IN ('', 'UNKNOW')
