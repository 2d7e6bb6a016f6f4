SELECT * EXCLUDE (with_feed) FROM user_marts WHERE NOT with_feed
