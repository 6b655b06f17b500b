-- Runs of each user's messages in one city, over the merged log.
WITH starts AS (
    SELECT * FROM @trail[geo_events=merged_log]
    WHERE event_type = 'message'
    QUALIFY city_name IS DISTINCT FROM lag(city_name) OVER (PARTITION BY user_id ORDER BY datetime, event_id)
)
SELECT user_id, row_number() OVER w AS version, city_name AS act_city, datetime AS valid_from,
       lead(datetime) OVER w AS valid_to, lead(datetime) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY user_id ORDER BY datetime, event_id)
