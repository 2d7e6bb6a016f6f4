SELECT user_id, travel_count, travel_array FROM user_marts WHERE NOT with_feed AND travel_count IS NOT NULL
