WITH states AS (
    SELECT false AS is_new, * FROM clean_flights
    UNION ALL BY NAME
    SELECT true AS is_new, * FROM upsert_flight_updates
),
asked AS (
    SELECT *, unnest(['carrier', 'origin', 'dest', 'aircraft']) AS link,
        unnest([Carrier, Origin, Dest, TailNum]) AS wanted
    FROM states
),
compared AS (
    SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, asked.link,
        max(code) FILTER (NOT is_new) AS old_key, max(code) FILTER (is_new) AS new_key, max(update_id) AS update_id
    FROM asked
    LEFT JOIN link_targets ON link_targets.link = asked.link AND code = wanted
    GROUP BY ALL
)
SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, link,
    CASE WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'removed' ELSE 'moved' END AS change,
    old_key, new_key, update_id
FROM compared
WHERE old_key IS DISTINCT FROM new_key
