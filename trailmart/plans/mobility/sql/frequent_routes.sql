-- Slices of three to five cities that occur in the routes of at least two users.
SELECT travel_array[start:start + stops - 1] AS route, stops, count(DISTINCT user_id) AS users, count(*) AS occurrences
FROM (SELECT *, generate_subscripts(travel_array, 1) AS start FROM @travel_routes),
     (VALUES (3), (4), (5)) lengths(stops)
WHERE start + stops - 1 <= travel_count
GROUP BY ALL
HAVING users >= 2
