-- Rows whose point is on the globe.
SELECT * FROM @flatten_events WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
