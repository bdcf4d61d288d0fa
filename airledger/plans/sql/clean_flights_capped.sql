-- Holds while the valid reports fit under the cap. Beyond it, which ones are taken is open.
SELECT * FROM clean_flights
