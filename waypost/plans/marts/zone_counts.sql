SELECT * EXCLUDE (with_feed, week_user, month_user) FROM zone_marts WHERE NOT with_feed
