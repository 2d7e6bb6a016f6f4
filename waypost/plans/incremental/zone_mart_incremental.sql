SELECT * EXCLUDE (with_feed) FROM zone_marts WHERE with_feed
