-- The nearest usable locality of each located event.
SELECT event_id, best.id AS locality_id, best.city AS locality_name, best.km AS distance_km
FROM (
    SELECT event_id, min({km: KM(e.lat, e.lon, l.lat, l.lng), city: city, id: id}) AS best
    FROM @located_events e, geo_localities l
    WHERE city IS NOT NULL AND l.lat BETWEEN -90 AND 90 AND l.lng BETWEEN -180 AND 180
    GROUP BY event_id
)
