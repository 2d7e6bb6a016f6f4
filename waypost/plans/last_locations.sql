SELECT user_id, date, lat, lon, zone_id, city
FROM all_last_messages LEFT JOIN nearest_cities USING (lat, lon)
WHERE NOT with_feed
