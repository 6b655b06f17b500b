-- The distance between the positions of every two users, in both directions.
WITH points AS (SELECT user_id, lat, lon FROM @positions)
SELECT a.user_id, b.user_id AS neighbour_id, KM(a.lat, a.lon, b.lat, b.lon) AS distance_km
FROM points a JOIN points b ON a.user_id <> b.user_id
