-- Events and registrations per month and zone.
SELECT date_trunc('month', datetime)::DATE AS month, zone_id,
       count(*) FILTER (event_type = 'message') AS month_message,
       count(*) FILTER (event_type = 'reaction') AS month_reaction,
       count(*) FILTER (event_type = 'subscription') AS month_subscription,
       count(*) FILTER (is_registration) AS month_user
FROM @zoned_events
GROUP BY ALL
