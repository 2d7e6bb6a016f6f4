SELECT user_left AS user_id,
       (row_number() OVER (PARTITION BY user_left ORDER BY round(distance_km * 1000), user_right))::INT AS rank,
       user_right AS neighbour_id, distance_km
FROM distances
QUALIFY rank <= 5
