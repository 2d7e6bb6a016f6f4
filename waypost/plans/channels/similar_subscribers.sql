WITH sizes AS (SELECT user_id, count(*) AS size FROM memberships GROUP BY ALL HAVING size >= 3)
SELECT user_left, user_right, shared_channels, shared_channels / (a.size + b.size - shared_channels) AS jaccard
FROM co_members JOIN sizes AS a ON a.user_id = user_left JOIN sizes AS b ON b.user_id = user_right
WHERE user_left < user_right AND jaccard >= 0.5
