-- Each event once, with its city and local time.
SELECT DISTINCT event_id, event_type, user_id, datetime, city_name, local_time FROM @tagged_events
