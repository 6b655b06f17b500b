-- Consecutive long stays in different cities.
SELECT user_id, lag(city_name) OVER w AS from_city, lag(end_date) OVER w AS left_on,
       city_name AS to_city, start_date AS settled_on
FROM @city_stays
WHERE duration_days >= 27
WINDOW w AS (PARTITION BY user_id ORDER BY end_date)
QUALIFY from_city <> to_city
