-- Contacts with the same origin, destination and day of a move.
WITH journeys AS (SELECT DISTINCT user_id, arrived_at::DATE AS day, from_city, city_name FROM @city_arrivals)
SELECT u1 AS user_left, u2 AS user_right, count(*) AS moves, min(day) AS first_day, max(day) AS last_day
FROM journeys a
JOIN journeys b USING (day, from_city, city_name)
JOIN @contact_pairs ON u1 = a.user_id AND u2 = b.user_id
GROUP BY ALL
