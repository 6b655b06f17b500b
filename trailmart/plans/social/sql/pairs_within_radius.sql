-- Pairs of users at most a kilometre apart.
SELECT user_id AS user_left, neighbour_id AS user_right, distance_km
FROM @user_distances
WHERE user_id < neighbour_id AND distance_km <= 1
