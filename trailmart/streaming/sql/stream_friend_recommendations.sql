-- The pairs of the daily friend mart.
SELECT user_left, user_right, zone_id FROM @recommended_pairs
