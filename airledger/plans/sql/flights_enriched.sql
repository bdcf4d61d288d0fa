SELECT f.*, c.carrier_name AS CarrierName, o.airport AS OriginAirportName, d.airport AS DestAirportName,
    p.Manufacturer AS PlaneManufacturer, p.Model AS PlaneModel
FROM clean_flights f
LEFT JOIN clean_carriers c ON c.carrier_code = f.Carrier
LEFT JOIN clean_airports o ON trim(o.iata, ' ') = f.Origin
LEFT JOIN clean_airports d ON trim(d.iata, ' ') = f.Dest
LEFT JOIN clean_planes p ON p.TailNum = f.TailNum
