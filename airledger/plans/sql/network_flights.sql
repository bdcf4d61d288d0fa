SELECT * FROM clean_flights WHERE Origin <> '' AND Dest <> '' AND Origin <> Dest
