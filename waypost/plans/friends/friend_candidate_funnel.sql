SELECT user_id,
       coalesce(sum(pairs.join_pairs), 0)::BIGINT AS co_subscriptions,
       coalesce(sum(pairs.join_pairs) FILTER (wrote IS NULL), 0)::BIGINT AS never_wrote,
       coalesce(sum(suggestions.join_pairs), 0)::BIGINT AS within_1km
FROM (SELECT DISTINCT user_id FROM memberships)
LEFT JOIN co_members AS pairs ON user_left = user_id
LEFT JOIN (SELECT *, true AS wrote FROM in_touch) USING (user_left, user_right)
LEFT JOIN suggestions USING (user_left, user_right)
GROUP BY user_id
