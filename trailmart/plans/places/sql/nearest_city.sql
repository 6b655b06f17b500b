-- Every row with its nearest city and local time.
SELECT event_id, event_type, user_id, datetime, city_name, city_timezone, local_time FROM @tagged_events
