-- Trail events in another city than the one before.
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY datetime, event_id) AS arrival_no,
       event_id, datetime AS arrived_at, local_time, from_city, city_name
FROM (SELECT *, lag(city_name) OVER (PARTITION BY user_id ORDER BY datetime, event_id) AS from_city FROM @trail)
WHERE from_city IS DISTINCT FROM city_name
