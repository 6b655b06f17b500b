-- Each user's five nearest others.
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY distance_km, neighbour_id)::INT AS nth,
       neighbour_id, distance_km
FROM @user_distances
QUALIFY nth <= 5
