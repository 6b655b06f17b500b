-- Runs of trail events away from home, told apart by the number of events at home before them.
WITH counted AS (
    SELECT *, count(*) FILTER (city_name = home_city) OVER w AS times_home, lead(datetime) OVER w AS next_time
    FROM @trail JOIN @home_city USING (user_id)
    WINDOW w AS (PARTITION BY user_id ORDER BY datetime, event_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY times_home) AS trip_no, home_city,
       min(datetime) AS started_at, last(next_time ORDER BY datetime, event_id) AS returned_at,
       count(DISTINCT city_name) AS cities
FROM counted
WHERE city_name <> home_city AND times_home > 0
GROUP BY user_id, home_city, times_home
