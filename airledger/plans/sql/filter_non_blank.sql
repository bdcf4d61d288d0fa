SELECT * FROM raw_planes WHERE trim(tailnum, ' ') <> ''
