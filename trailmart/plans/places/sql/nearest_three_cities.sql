-- The three nearest city names of each located event.
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY distance_km, city_name)::INT AS nth,
       city_name, distance_km
FROM (
    SELECT event_id, city_name, min(KM(lat, lon, city_lat, city_lon)) AS distance_km
    FROM @located_events, @usable_cities
    GROUP BY ALL
)
QUALIFY nth <= 3
