-- Weekly counts with each non-message in the city of its user's latest earlier located message.
WITH placed AS (
    SELECT *, last_value(CASE WHEN event_type = 'message' AND user_id IS NOT NULL THEN city_name END IGNORE NULLS)
              OVER (PARTITION BY user_id ORDER BY datetime, event_id) AS last_city
    FROM @tagged_events
    WHERE datetime IS NOT NULL AND event_type IN ('message', 'reaction', 'subscription')
)
SELECT date_trunc('week', datetime)::DATE AS week,
       CASE WHEN event_type = 'message' THEN city_name ELSE last_city END AS zone_id,
       count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions
FROM placed
GROUP BY ALL
