SELECT * FROM raw_planes
