SELECT user_left,
       (row_number() OVER (PARTITION BY user_left ORDER BY shared_channels DESC, round(distance_km * 1000), user_right))::INT
           AS rank,
       user_right, shared_channels, distance_km
FROM suggestions
QUALIFY rank <= 5
