-- Messages at their own point, all other events at their user's position.
SELECT e.event_id, e.event_type, user_id,
       CASE WHEN e.event_type = 'message' THEN e.lat ELSE p.lat END AS lat,
       CASE WHEN e.event_type = 'message' THEN e.lon ELSE p.lon END AS lon
FROM @flatten_events e LEFT JOIN @positions p USING (user_id)
