-- The friend mart without the time of the run.
SELECT user_left, user_right, city AS zone_id
FROM (SELECT *, unnest(range(join_pairs)) FROM suggestions)
JOIN zoned_positions ON user_id = user_left
