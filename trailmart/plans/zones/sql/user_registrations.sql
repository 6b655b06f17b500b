-- Each user's earliest dated event.
SELECT user_id, event_id, event_type, datetime AS registered_at, zone_id FROM @zoned_events WHERE is_registration
