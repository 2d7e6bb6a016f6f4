SELECT user_id, time, timezone FROM user_marts WHERE NOT with_feed AND timezone IS NOT NULL
