WITH expected (dataset, expectation) AS (
    SELECT 'clean_flights', unnest([
        'real_date', 'has_carrier_and_number', 'joins_two_airports', 'positive_distance', 'positive_duration',
        'departure_has_delay', 'arrival_has_delay', 'arrival_has_departure', 'delays_within_a_day'])
    UNION ALL SELECT 'clean_airports', unnest(['plain_code', 'has_name', 'has_position'])
    UNION ALL SELECT 'clean_carriers', 'has_name'
    UNION ALL SELECT 'clean_planes', 'has_maker_and_model'
),
judged AS (
    SELECT 'clean_flights' AS dataset, MAP {
        'real_date': FlightDate >= DATE '1971-01-01',
        'has_carrier_and_number': Carrier <> '' AND FlightNumber IS NOT NULL,
        'joins_two_airports': Origin <> '' AND Dest <> '' AND Origin <> Dest,
        'positive_distance': Distance > 0,
        'positive_duration': ScheduledElapsedTime > 0,
        'departure_has_delay': NOT (ActualDepTime IS NOT NULL AND DepDelay IS NULL),
        'arrival_has_delay': NOT (ActualArrTime IS NOT NULL AND ArrDelay IS NULL),
        'arrival_has_departure': NOT (ActualArrTime IS NOT NULL AND ActualDepTime IS NULL),
        'delays_within_a_day': greatest(0, abs(DepDelay::BIGINT), abs(ArrDelay::BIGINT)) <= 1440} AS met
    FROM clean_flights
    UNION ALL
    SELECT 'clean_airports', MAP {
        'plain_code': regexp_full_match(iata, '[A-Z0-9]+'),
        'has_name': airport <> '',
        'has_position': abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)}
    FROM clean_airports
    UNION ALL
    SELECT 'clean_carriers', MAP {'has_name': carrier_name IS NOT NULL} FROM clean_carriers
    UNION ALL
    SELECT 'clean_planes', MAP {'has_maker_and_model': Manufacturer <> '' AND Model <> ''} FROM clean_planes
)
SELECT dataset, expectation, count(met) AS row_count,
    count(met) FILTER (met[expectation] IS NOT TRUE) AS failing_rows,
    failing_rows * 50 <= row_count AS is_tolerated
FROM expected
LEFT JOIN judged USING (dataset)
GROUP BY dataset, expectation
