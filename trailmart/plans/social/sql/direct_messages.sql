-- Messages from one user to another, once each.
SELECT DISTINCT event_id, datetime, message_from::VARCHAR AS sender, message_to::VARCHAR AS recipient
FROM @flatten_events
WHERE event_type = 'message' AND message_from <> message_to
