SELECT f.*, c.carrier_name AS CarrierName,
    o.airport AS OriginAirportName, o.city AS OriginCity, o.state AS OriginState, o.country AS OriginCountry,
    o.latitude AS OriginLatitude, o.longitude AS OriginLongitude,
    d.airport AS DestAirportName, d.city AS DestCity, d.state AS DestState, d.country AS DestCountry,
    d.latitude AS DestLatitude, d.longitude AS DestLongitude,
    p.Manufacturer AS PlaneManufacturer, p.Model AS PlaneModel, p.AircraftType, p.YearManufactured
FROM clean_flights f
LEFT JOIN clean_carriers c ON c.carrier_code = f.Carrier
LEFT JOIN airport_objects o ON o.iata = f.Origin
LEFT JOIN airport_objects d ON d.iata = f.Dest
LEFT JOIN aircraft_objects p ON p.TailNum = f.TailNum
