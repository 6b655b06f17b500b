-- Located messages per city and user, beside the city's total.
SELECT city_name AS zone_id, user_id, count(*) AS messages,
       sum(count(*)) OVER (PARTITION BY city_name)::BIGINT AS zone_messages
FROM @tagged_events
WHERE event_type = 'message' AND city_name IS NOT NULL AND user_id IS NOT NULL
GROUP BY city_name, user_id
