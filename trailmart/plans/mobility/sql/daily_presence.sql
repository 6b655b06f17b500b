-- The cities in which each user was seen on each day.
SELECT user_id, datetime::DATE AS event_date, city_name,
       count(*) AS event_count, min(datetime) AS first_seen, max(datetime) AS last_seen
FROM @trail
GROUP BY ALL
