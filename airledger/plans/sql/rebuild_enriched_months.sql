-- With unchanged inputs and no messages applied, rebuilt months hold what they held before.
SELECT * FROM publish_flights_by_month
