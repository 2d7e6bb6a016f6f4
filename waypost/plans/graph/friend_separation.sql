WITH RECURSIVE chains (user_left, user_right, links) AS (
    SELECT user_left, user_right, 1 FROM contacts SEMI JOIN suggestions USING (user_left)
    UNION
    SELECT chains.user_left, contacts.user_right, links + 1
    FROM chains JOIN contacts ON contacts.user_left = chains.user_right
    WHERE links < 4
)
SELECT user_left, user_right, min(links) AS degree
FROM suggestions LEFT JOIN chains USING (user_left, user_right)
WHERE user_left < user_right
GROUP BY ALL
