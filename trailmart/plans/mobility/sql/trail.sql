-- Each user's dated, located events, once each.
SELECT DISTINCT user_id, datetime, event_id, event_type, lat, lon, city_name, local_time
FROM @tagged_events
WHERE user_id IS NOT NULL AND datetime IS NOT NULL AND city_name IS NOT NULL
