-- The city of the home stay, or else the current city.
SELECT user_id, p.city_name AS act_city, coalesce(s.city_name, p.city_name) AS home_city
FROM @positions p LEFT JOIN (SELECT * FROM @city_stays WHERE is_home) s USING (user_id)
