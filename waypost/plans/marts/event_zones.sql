SELECT month, week, date, event_type, message_id, message_from, "user" AS user_id, zone_id, distance FROM zoned
