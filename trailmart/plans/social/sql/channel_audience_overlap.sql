-- Pairs of channels with a common subscriber.
WITH edges AS (SELECT *, count(*) OVER (PARTITION BY channel_id) AS audience FROM @subscription_edges)
SELECT a.channel_id AS channel_left, b.channel_id AS channel_right, count(*) AS shared_users,
       count(*) / (max(a.audience) + max(b.audience) - count(*)) AS jaccard
FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.channel_id < b.channel_id
GROUP BY ALL
