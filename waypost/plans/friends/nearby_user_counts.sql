SELECT user_id, count(user_right) AS neighbours, count(user_right) - count(wrote) AS strangers
FROM positions
LEFT JOIN (SELECT * FROM distances WHERE distance_km <= 1) ON user_left = user_id
LEFT JOIN (SELECT *, true AS wrote FROM in_touch) USING (user_left, user_right)
GROUP BY user_id
