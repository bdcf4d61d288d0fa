SELECT * EXCLUDE (feed, ScheduledElapsedTime) FROM feed_flights WHERE feed = 'partner'
