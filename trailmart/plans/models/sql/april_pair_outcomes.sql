-- The pairs recommended on 1 April 2025, and whether they talked in the 30 days from then.
WITH talks AS (
    SELECT DISTINCT least(sender, recipient) AS u1, greatest(sender, recipient) AS u2
    FROM @direct_messages
    WHERE datetime >= DATE '2025-04-01' AND datetime < DATE '2025-05-01'
)
SELECT user_left, user_right, u1 IS NOT NULL AS contacted
FROM @recommended_pairs[geo_events=log_before_april] LEFT JOIN talks ON u1 = user_left AND u2 = user_right
