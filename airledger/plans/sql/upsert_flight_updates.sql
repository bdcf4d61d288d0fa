WITH winners AS (
    SELECT *
    FROM status_messages
    QUALIFY row_number() OVER (
        PARTITION BY FlightDate, Carrier, FlightNumber, Origin, Dest
        ORDER BY last_updated_ts_utc DESC NULLS LAST, update_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT f.*, NULL, NULL
FROM clean_flights f
ANTI JOIN winners w
    ON (f.FlightDate, f.Carrier, f.FlightNumber, f.Origin, f.Dest)
    IS NOT DISTINCT FROM (w.FlightDate, w.Carrier, w.FlightNumber, w.Origin, w.Dest)
