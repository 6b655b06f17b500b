-- The log plus the earliest delivery of every other event.
SELECT * FROM geo_events
UNION ALL
SELECT * FROM geo_deliveries ANTI JOIN geo_events USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY date) = 1
