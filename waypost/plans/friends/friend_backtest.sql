SELECT zone_id, shared_channels, count(*) AS suggested_pairs, count(wrote) AS converted_pairs,
       count(wrote) / count(*) AS conversion
FROM suggestions
JOIN zoned_positions ON user_id = user_left
LEFT JOIN (SELECT user_left, user_right, true AS wrote FROM all_in_touch WHERE with_feed) USING (user_left, user_right)
WHERE user_left < user_right
GROUP BY ALL
