SELECT tail AS TailNum, manufacturer AS Manufacturer, model AS Model, type AS AircraftType, built AS YearManufactured
FROM decoded_planes
WHERE tail <> '' AND built BETWEEN 1900 AND year(current_date)
