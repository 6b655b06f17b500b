-- Nearby strangers as of 1 April 2025, and how many of them talked from then on.
SELECT zone_id, shared_channels IS NOT NULL AS shares_channel, count(*) AS pairs,
       count(*) FILTER (last_message >= DATE '2025-04-01') AS contacted_pairs
FROM @nearby_pairs[geo_events=log_before_april]
LEFT JOIN @contact_pairs ON u1 = user_left AND u2 = user_right
WHERE NOT in_contact
GROUP BY ALL
