-- Each city's monthly users, by whether it is their home.
SELECT date_trunc('month', datetime)::DATE AS month, city_name AS zone_id,
       count(DISTINCT user_id) FILTER (city_name = home_city) AS residents,
       count(DISTINCT user_id) FILTER (city_name <> home_city) AS visitors
FROM @trail JOIN @home_city USING (user_id)
GROUP BY ALL
