WITH RECURSIVE
voters AS (SELECT * FROM contacts UNION SELECT user_left, user_left FROM contacts),
labels (step, user_id, label) AS (
    SELECT DISTINCT 0, user_left, user_left FROM contacts
    UNION ALL
    SELECT step + 1, user_right, first(label ORDER BY votes DESC, label)
    FROM (SELECT step, user_right, label, count(*) AS votes FROM labels JOIN voters ON user_left = user_id GROUP BY ALL)
    WHERE step < 10
    GROUP BY step, user_right
),
communities AS (SELECT user_id, label, count(*) OVER (PARTITION BY label) AS size FROM labels WHERE step = 10)
SELECT own.user_id, own.label AS community_id, own.size AS community_size,
       count(*) FILTER (other.label = own.label) AS inside_contacts
FROM contacts JOIN communities AS own ON own.user_id = user_left JOIN communities AS other ON other.user_id = user_right
GROUP BY ALL
