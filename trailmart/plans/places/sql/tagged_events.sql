-- Every row with its nearest city, found by measuring the distance to all of them. Nulls sort last in a struct.
WITH nearest AS (
    SELECT event_id,
           unnest(min({city_km: KM(lat, lon, city_lat, city_lon), city_name: city_name, city_timezone: city_timezone}))
    FROM @located_events, @usable_cities
    GROUP BY event_id
)
SELECT *, timezone(city_clock, timezone('UTC', datetime)) AS local_time
FROM @flatten_events
LEFT JOIN nearest USING (event_id)
LEFT JOIN (SELECT name AS city_clock FROM pg_timezone_names()) ON city_clock = city_timezone
