-- Rejected rows with the first reason that applies.
WITH checked AS (
    SELECT event_id, date, CASE
        WHEN event_id IN (SELECT event_id FROM geo_events WHERE event IS NULL) THEN 'no_body'
        WHEN event_type IS NULL OR event_type NOT IN ('message', 'reaction', 'subscription') THEN 'bad_type'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN datetime IS NULL THEN 'bad_time'
        WHEN lat IS NULL AND lon IS NULL OR lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN NULL
        ELSE 'bad_point' END AS reason
    FROM @flatten_events
)
SELECT * FROM checked WHERE reason IS NOT NULL
