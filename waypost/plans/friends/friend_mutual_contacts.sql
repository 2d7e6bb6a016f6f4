WITH mutual AS (
    SELECT pair.user_left, pair.user_right, count(*) AS mutual_count, sum(1 / ln(a.degree)) AS score
    FROM suggestions AS pair
    JOIN (SELECT *, count(*) OVER (PARTITION BY user_right) AS degree FROM in_touch) AS a ON a.user_left = pair.user_left
    JOIN in_touch AS b ON b.user_left = pair.user_right AND b.user_right = a.user_right
    GROUP BY ALL
)
SELECT user_left, user_right, coalesce(mutual_count, 0) AS mutual_count, coalesce(score, 0) AS score
FROM suggestions LEFT JOIN mutual USING (user_left, user_right)
WHERE user_left < user_right
