-- Hops of more than 100 km at more than 1000 km/h.
SELECT event_id, user_id, previous.event_id AS previous_event_id, distance_km,
       (epoch_us(datetime) - epoch_us(previous.datetime)) / 1e6 AS elapsed_seconds
FROM @hops
WHERE distance_km > 100 AND distance_km * 3600 > 1000 * elapsed_seconds
