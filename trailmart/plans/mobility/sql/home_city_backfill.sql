-- Current and home city, worked out afresh for each month from the events up to its end.
WITH visible AS (
    SELECT month, t.*
    FROM (SELECT DISTINCT date_trunc('month', datetime)::DATE AS month FROM @flatten_events)
    JOIN @trail t ON datetime < month + INTERVAL 1 MONTH
), presence AS (
    SELECT month, user_id, datetime::DATE AS day, city_name, max(datetime) AS last_seen FROM visible GROUP BY ALL
), flagged AS (
    SELECT *, city_name IS DISTINCT FROM
              lag(city_name) OVER (PARTITION BY month, user_id ORDER BY day, last_seen, city_name) AS is_change
    FROM presence
), long_stays AS (
    SELECT month, user_id, city_name, max(day) AS end_date
    FROM (SELECT *, sum(is_change::INT) OVER (PARTITION BY month, user_id ORDER BY day) AS changes FROM flagged)
    GROUP BY month, user_id, city_name, changes
    HAVING max(day) - min(day) + 1 >= 27
), homes AS (
    SELECT month, user_id, arg_max(city_name, end_date) AS home FROM long_stays GROUP BY ALL
), whereabouts AS (
    SELECT month, user_id, arg_max(city_name, (datetime, event_id)) AS act_city
    FROM visible WHERE event_type = 'message' GROUP BY ALL
)
SELECT month, user_id, act_city, coalesce(home, act_city) AS home_city
FROM whereabouts LEFT JOIN homes USING (month, user_id)
