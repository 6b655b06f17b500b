-- Each user's arrivals as a list.
SELECT user_id, count(*) AS travel_count, list(city_name ORDER BY arrival_no) AS travel_array,
       max(arrived_at) AS last_arrival
FROM @city_arrivals
GROUP BY user_id
