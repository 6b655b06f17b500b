-- Each user's latest located message.
SELECT * FROM @tagged_events
WHERE event_type = 'message' AND user_id IS NOT NULL AND city_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY datetime DESC NULLS LAST, event_id DESC) = 1
