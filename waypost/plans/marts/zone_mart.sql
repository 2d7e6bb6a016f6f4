SELECT * EXCLUDE (with_feed) FROM zone_marts WHERE NOT with_feed
