-- Events per city, local weekday and local hour.
SELECT *, event_count / sum(event_count) OVER (PARTITION BY zone_id)::DOUBLE AS zone_share
FROM (
    SELECT city_name AS zone_id, isodow(local_time)::INT AS local_weekday, hour(local_time)::INT AS local_hour,
           count(*) AS event_count
    FROM @tagged_events
    WHERE local_time IS NOT NULL
    GROUP BY ALL
)
