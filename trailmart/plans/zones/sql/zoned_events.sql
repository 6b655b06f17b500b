-- Dated rows with the zone in which the zone mart counts them, and each user's first.
SELECT e.event_id, e.event_type, user_id, e.datetime,
       CASE WHEN e.event_type = 'message' THEN e.city_name ELSE p.city_name END AS zone_id,
       user_id IS NOT NULL
       AND row_number() OVER (PARTITION BY user_id ORDER BY e.datetime, e.event_id) = 1 AS is_registration
FROM @tagged_events e LEFT JOIN @positions p USING (user_id)
WHERE e.datetime IS NOT NULL
