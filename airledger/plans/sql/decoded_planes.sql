SELECT *, upper(trim(tailnum, ' ')) AS tail,
    CASE WHEN regexp_full_match(year, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
         THEN try_cast(regexp_replace(year, '^ *([+-]?)([0-9]*).*', '\10\2') AS INTEGER) END AS built
FROM raw_planes
