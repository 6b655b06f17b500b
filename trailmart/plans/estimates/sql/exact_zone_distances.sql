-- The distances between each zone's events and its city, in ascending order.
SELECT city_name AS zone_id, list(city_km ORDER BY city_km) AS distances
FROM @tagged_events
WHERE city_name IS NOT NULL
GROUP BY ALL
