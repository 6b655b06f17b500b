-- Moves of at most 5 km between each two cities, and their share of all moves between them.
SELECT least(from_city, a.city_name) AS city_left, greatest(from_city, a.city_name) AS city_right,
       count(*) FILTER (distance_km <= 5) AS short_moves, count(DISTINCT a.user_id) FILTER (distance_km <= 5) AS users,
       short_moves / count(*) AS short_share
FROM @city_arrivals a JOIN @hops USING (event_id)
WHERE from_city IS NOT NULL
GROUP BY 1, 2
HAVING short_moves > 0
