SELECT date, event_type, "user" AS user_id, channel_id AS subscription_channel, message_id,
       message_from AS user_msg_from, message_to AS user_msg_to, lat, lon
FROM stored
