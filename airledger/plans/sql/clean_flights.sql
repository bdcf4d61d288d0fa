SELECT * EXCLUDE (feed) FROM feed_flights WHERE feed = 'main'
