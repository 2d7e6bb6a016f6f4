SELECT message_id, user_id, date, zone_id AS city_id, city, distance FROM kept_messages WHERE NOT with_feed
