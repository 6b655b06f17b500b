-- For every active day and user, the city of their latest trail event so far.
WITH evenings AS (
    SELECT user_id, datetime::DATE AS day, arg_max(city_name, (datetime, event_id)) AS city FROM @trail GROUP BY ALL
), whereabouts AS (
    SELECT event_date, user_id, arg_max(city, day) AS zone_id, max(day) AS last_day
    FROM (SELECT DISTINCT day AS event_date FROM evenings) JOIN evenings ON day <= event_date
    GROUP BY ALL
)
SELECT event_date, zone_id, count(*) AS users, count(*) FILTER (last_day = event_date) AS seen_today
FROM whereabouts
GROUP BY ALL
