-- Repeated, incomplete and late rows per load day.
SELECT date AS load_date,
       count(*) AS row_count,
       count(*) - count(DISTINCT event_id) AS repeated_rows,
       count(*) - count(user_id) AS no_user,
       count(*) - count(datetime) AS undated,
       count(*) - count(*) FILTER (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) AS unlocated,
       count(*) FILTER (date > datetime::DATE) AS late_rows,
       greatest(max(date - datetime::DATE), 0)::INT AS max_delay_days
FROM @flatten_events
GROUP BY date
