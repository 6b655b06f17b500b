-- DBSCAN over all pairs of the positions that are over 50 km from every city, and each cluster's centre.
WITH RECURSIVE remote AS (
    SELECT user_id, lat, lon, city_km FROM @positions WHERE city_km > 50 AND (lat <> 0 OR lon <> 0)
), neighbours AS (
    SELECT a.user_id, b.user_id AS other FROM remote a, remote b WHERE KM(a.lat, a.lon, b.lat, b.lon) <= 25
), cores AS (
    SELECT user_id FROM neighbours GROUP BY user_id HAVING count(*) >= 3
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM cores
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (user_id) WHERE other IN (SELECT user_id FROM cores)
), settlers AS (
    SELECT other AS user_id, min(origin) AS cluster_id FROM reached JOIN neighbours USING (user_id) GROUP BY other
), settlements AS (
    SELECT cluster_id, count(*) AS users, avg(city_km) AS mean_city_km, sum(sin(radians(lat))) AS z,
           sum(cos(radians(lat)) * cos(radians(lon))) AS x, sum(cos(radians(lat)) * sin(radians(lon))) AS y
    FROM remote JOIN settlers USING (user_id) GROUP BY cluster_id
)
SELECT cluster_id, degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon, users, mean_city_km
FROM settlements
