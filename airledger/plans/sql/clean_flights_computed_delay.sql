SELECT * EXCLUDE (feed, Distance, ScheduledElapsedTime) FROM feed_flights WHERE feed = 'legacy'
