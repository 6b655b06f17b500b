-- Each user's latest trail event.
SELECT user_id, datetime, city_name, local_time FROM @trail
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY datetime DESC, event_id DESC) = 1
