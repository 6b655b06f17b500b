-- Events per city in one-hour windows that start every half hour.
SELECT time_bucket(INTERVAL 30 MINUTE, datetime) - to_minutes(back) AS window_start, city_name AS zone_id,
       count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (event_type = 'reaction') AS reactions,
       count(*) FILTER (event_type = 'subscription') AS subscriptions
FROM @tagged_events, (VALUES (0), (30)) offsets(back)
WHERE datetime IS NOT NULL AND city_name IS NOT NULL AND event_type IN ('message', 'reaction', 'subscription')
GROUP BY ALL
