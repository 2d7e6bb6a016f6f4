SELECT user_left, user_right, distance_km AS distance FROM (SELECT *, unnest(range(join_pairs)) FROM suggestions)
