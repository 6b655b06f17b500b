-- The nested rows dated before 1 April 2025.
SELECT * FROM geo_events WHERE event_id IN (SELECT event_id FROM @flatten_events WHERE datetime < DATE '2025-04-01')
