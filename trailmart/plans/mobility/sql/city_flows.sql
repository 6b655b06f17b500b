-- Moves per month, origin and destination.
SELECT date_trunc('month', arrived_at)::DATE AS month, from_city, city_name AS to_city,
       count(*) AS moves, count(DISTINCT user_id) AS users
FROM @city_arrivals
WHERE from_city IS NOT NULL
GROUP BY ALL
