-- Each trail event with the one before it and with its user's first.
SELECT *, CASE WHEN previous IS NOT NULL THEN KM(previous.lat, previous.lon, lat, lon) END AS distance_km
FROM (
    SELECT *, lag({lat: lat, lon: lon, event_id: event_id, datetime: datetime}) OVER w AS previous,
           first_value({lat: lat, lon: lon}) OVER w AS origin
    FROM @trail
    WINDOW w AS (PARTITION BY user_id ORDER BY datetime, event_id)
)
