-- Distinct users per city and day.
SELECT city_name AS zone_id, datetime::DATE AS event_date, count(DISTINCT user_id) AS users FROM @trail GROUP BY ALL
