SELECT user_left, channel_id, user_right, distance_km
FROM (
    SELECT user_id AS user_left, channel_id FROM all_memberships WHERE with_feed
    EXCEPT
    SELECT user_id, channel_id FROM memberships
)
JOIN (SELECT user_id AS user_right, channel_id FROM memberships) USING (channel_id)
JOIN distances USING (user_left, user_right)
ANTI JOIN in_touch USING (user_left, user_right)
WHERE distance_km <= 1
