-- Days in one city with equally many changes of city before their end, and the last stay of 27 days or more.
WITH flagged AS (
    SELECT *, city_name IS DISTINCT FROM
              lag(city_name) OVER (PARTITION BY user_id ORDER BY event_date, last_seen, city_name) AS is_change
    FROM @daily_presence
), numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY user_id ORDER BY event_date) AS changes FROM flagged
), stays AS (
    SELECT user_id, city_name, min(event_date) AS start_date, max(event_date) AS end_date,
           (end_date - start_date + 1)::INT AS duration_days
    FROM numbered
    GROUP BY user_id, city_name, changes
)
SELECT *, duration_days >= 27
          AND end_date = max(end_date) FILTER (duration_days >= 27) OVER (PARTITION BY user_id) AS is_home
FROM stays
