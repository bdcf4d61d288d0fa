SELECT UniqueCarrier AS Carrier, TailNum, Origin, Dest,
    upper(trim(UniqueCarrier, ' ')) AS CleanCarrier, upper(trim(TailNum, ' ')) AS CleanTailNum,
    upper(trim(Origin, ' ')) AS CleanOrigin, upper(trim(Dest, ' ')) AS CleanDest
FROM raw_flights
