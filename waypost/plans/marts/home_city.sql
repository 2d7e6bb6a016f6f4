SELECT user_id, home_city FROM user_marts WHERE NOT with_feed AND home_city IS NOT NULL
