SELECT *
FROM clean_planes
QUALIFY row_number() OVER (
    PARTITION BY TailNum
    ORDER BY Manufacturer NULLS LAST, Model NULLS LAST, AircraftType NULLS LAST, YearManufactured) = 1
