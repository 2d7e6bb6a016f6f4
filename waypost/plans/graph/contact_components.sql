WITH RECURSIVE circles (user_id, circle_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM messaging_users
    UNION ALL
    SELECT user_right, min(changed.circle_id)
    FROM circles AS changed
    JOIN contacts ON user_left = changed.user_id
    JOIN recurring.circles AS known ON known.user_id = user_right
    WHERE changed.circle_id < known.circle_id
    GROUP BY user_right
)
SELECT user_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size FROM circles
