SELECT * EXCLUDE (tail, built) FROM decoded_planes WHERE built BETWEEN 1900 AND year(current_date)
