-- Current city, home city, route and last local time of each user with a position.
SELECT user_id, act_city, home_city, travel_count, travel_array, local_time
FROM @home_city LEFT JOIN @travel_routes USING (user_id) LEFT JOIN @last_event_local_time USING (user_id)
