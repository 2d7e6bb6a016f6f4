WITH RECURSIVE
nodes AS (
    SELECT user_id, count(*) FILTER (sends) AS recipients, count(*) FILTER (NOT sends) AS writers, count(*) OVER () AS n
    FROM (SELECT unnest([user_left, user_right]) AS user_id, unnest([true, false]) AS sends FROM letters)
    GROUP BY user_id
),
scores (step, user_id, score) AS (
    SELECT 0, user_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, user_id, 0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(received, 0) + dangling / n)
    FROM nodes
    LEFT JOIN (
        SELECT user_right, sum(score / recipients) AS received
        FROM scores JOIN nodes USING (user_id) JOIN letters ON user_left = user_id GROUP BY ALL
    ) ON user_right = user_id,
    (SELECT step, sum(if(recipients = 0, score, 0)) AS dangling FROM scores JOIN nodes USING (user_id) GROUP BY ALL)
    WHERE step < 20
)
SELECT user_id, writers, score AS influence FROM scores JOIN nodes USING (user_id) WHERE step = 20
