-- Dated, located messages per month and city.
SELECT date_trunc('month', datetime)::DATE AS month, city_name AS zone_id, count(*) AS messages
FROM @tagged_events
WHERE event_type = 'message' AND city_name IS NOT NULL AND datetime IS NOT NULL
GROUP BY ALL
