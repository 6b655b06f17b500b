-- Each user's dated rows, cut at every gap of more than 30 minutes.
WITH flagged AS (
    SELECT *, datetime > lag(datetime) OVER (PARTITION BY user_id ORDER BY datetime) + INTERVAL 30 MINUTE AS opens
    FROM @tagged_events
    WHERE user_id IS NOT NULL AND datetime IS NOT NULL
)
SELECT user_id, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS event_count,
       arg_min(city_name, (datetime, event_id)) FILTER (city_name IS NOT NULL) AS first_city
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY datetime) AS gaps FROM flagged)
GROUP BY user_id, gaps
