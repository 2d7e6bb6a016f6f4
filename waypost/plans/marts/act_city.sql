SELECT user_id, act_city FROM user_marts WHERE NOT with_feed
