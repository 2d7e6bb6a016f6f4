SELECT * EXCLUDE (with_feed) FROM city_runs WHERE NOT with_feed
