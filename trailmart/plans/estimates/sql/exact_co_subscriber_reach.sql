-- The number of other users who share a channel with each user.
SELECT a.user_id, count(DISTINCT channel_id) AS channels, count(DISTINCT b.user_id) - 1 AS co_subscribers
FROM @subscription_edges a JOIN @subscription_edges b USING (channel_id)
GROUP BY ALL
