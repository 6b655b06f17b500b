-- Who subscribes to which channel.
SELECT user_id, subscription_channel AS channel_id, count(DISTINCT event_id) AS subscriptions,
       min(datetime) AS first_subscribed
FROM @flatten_events
WHERE event_type = 'subscription' AND user_id IS NOT NULL AND subscription_channel IS NOT NULL
GROUP BY user_id, subscription_channel
