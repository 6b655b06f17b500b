-- Users by the day and own city of their earliest dated event.
SELECT datetime::DATE AS event_date, city_name AS zone_id, count(*) AS new_users
FROM (
    SELECT * FROM @tagged_events
    WHERE user_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY datetime, event_id) = 1
)
GROUP BY ALL
