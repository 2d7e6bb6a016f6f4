SELECT month, week, date, "user", event_type, message_from, zone_id FROM kept_events WHERE NOT with_feed
