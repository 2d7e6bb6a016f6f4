SELECT "user" AS user_id, channel_id AS subscription_channel FROM stored WHERE "user" IS NOT NULL AND channel_id IS NOT NULL
