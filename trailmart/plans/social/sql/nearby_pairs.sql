-- Pairs within a kilometre, with the city of user_left and the other conditions of the friend rule.
SELECT user_left, user_right, distance_km, shared_channels, u1 IS NOT NULL AS in_contact,
       city_name AS zone_id, city_clock
FROM @pairs_within_radius
LEFT JOIN (SELECT user_left, user_right, shared_channels FROM @co_subscribers) USING (user_left, user_right)
LEFT JOIN @contact_pairs ON u1 = user_left AND u2 = user_right
JOIN @positions ON user_id = user_left
