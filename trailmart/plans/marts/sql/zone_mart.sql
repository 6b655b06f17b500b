-- Events and registrations per month, zone and week, beside the month's own counts.
WITH weekly AS (
    SELECT date_trunc('month', datetime)::TIMESTAMP AS month, zone_id, date_trunc('week', datetime)::TIMESTAMP AS week,
           count(*) FILTER (event_type = 'message') AS week_message,
           count(*) FILTER (event_type = 'reaction') AS week_reaction,
           count(*) FILTER (event_type = 'subscription') AS week_subscription,
           count(*) FILTER (is_registration) AS week_user
    FROM @zoned_events
    GROUP BY ALL
)
SELECT w.*, month_message, month_reaction, month_subscription, month_user
FROM weekly w JOIN @zone_monthly m ON m.month = w.month AND m.zone_id IS NOT DISTINCT FROM w.zone_id
