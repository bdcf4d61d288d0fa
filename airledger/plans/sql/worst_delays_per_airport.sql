SELECT Origin,
    (row_number() OVER (
        PARTITION BY Origin
        ORDER BY DepDelay DESC, FlightDate, Carrier NULLS LAST, FlightNumber NULLS LAST, Dest NULLS LAST
    ))::INTEGER AS delay_rank,
    FlightDate, Carrier, FlightNumber, Dest, TailNum, ScheduledDepTime, DepDelay, ArrDelay, CarrierName
FROM detailed_flights
WHERE Origin IS NOT NULL AND DepDelay IS NOT NULL
QUALIFY delay_rank <= 10
