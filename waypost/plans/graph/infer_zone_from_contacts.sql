WITH RECURSIVE inferred (user_id, zone_id, round_no, votes) USING KEY (user_id) AS (
    SELECT user_id, zone_id, 0, 0::BIGINT FROM zoned_positions
    UNION ALL
    SELECT user_right, first(zone_id ORDER BY votes DESC, zone_id), round_no + 1, max(votes)
    FROM (
        SELECT user_right, zone_id, round_no, count(*) AS votes
        FROM inferred JOIN in_touch ON user_left = user_id
        WHERE user_right NOT IN (SELECT user_id FROM recurring.inferred)
        GROUP BY ALL
    )
    GROUP BY user_right, round_no
)
SELECT * FROM messaging_users LEFT JOIN inferred USING (user_id)
