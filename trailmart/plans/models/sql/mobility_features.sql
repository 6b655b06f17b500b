-- Each user's number of trail events, active days, cities and arrivals.
SELECT user_id, count(*) AS points, count(DISTINCT datetime::DATE) AS active_days,
       count(DISTINCT city_name) AS cities, travel_count
FROM @trail JOIN @travel_routes USING (user_id)
GROUP BY ALL
