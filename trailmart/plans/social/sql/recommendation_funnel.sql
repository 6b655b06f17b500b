-- Users per zone, and the pairs left after each condition of the friend rule.
SELECT zone_id, users, count(user_left) AS nearby_pairs, count(shared_channels) AS channel_pairs,
       count(shared_channels) FILTER (NOT in_contact) AS recommended_pairs
FROM (SELECT city_name AS zone_id, count(*) AS users FROM @positions GROUP BY ALL)
LEFT JOIN @nearby_pairs USING (zone_id)
GROUP BY ALL
