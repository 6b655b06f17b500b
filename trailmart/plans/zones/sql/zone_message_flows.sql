-- Direct messages by their own city and the city of the recipient's position.
SELECT m.city_name AS from_zone, p.city_name AS to_zone,
       count(*) AS messages, count(DISTINCT m.message_from) AS senders,
       avg(CASE WHEN m.city_name || p.city_name IS NOT NULL THEN KM(m.lat, m.lon, p.lat, p.lon) END) AS mean_km
FROM @tagged_events m LEFT JOIN @positions p ON p.user_id = m.message_to::VARCHAR
WHERE m.event_type = 'message' AND m.message_from <> m.message_to
GROUP BY ALL
