-- The merged log, flattened.
SELECT event_id, date, event_type, user_id, datetime FROM @flatten_events[geo_events=merged_log]
