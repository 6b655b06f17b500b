-- All pairs of users with a common channel.
WITH edges AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS channels FROM @subscription_edges)
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels,
       a.channels AS left_channels, b.channels AS right_channels, u1 IS NOT NULL AS in_contact
FROM edges a
JOIN edges b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
LEFT JOIN @contact_pairs ON u1 = a.user_id AND u2 = b.user_id
GROUP BY ALL
