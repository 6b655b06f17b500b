-- The differences between the recommendations before and after the deliveries.
SELECT user_left, user_right,
       CASE WHEN o.zone_id IS NULL THEN 'added'
            WHEN n.zone_id IS NULL THEN 'withdrawn'
            ELSE 'rezoned' END AS change_type,
       o.zone_id AS old_zone_id, n.zone_id AS new_zone_id
FROM @recommended_pairs o FULL JOIN @recommended_pairs[geo_events=merged_log] n USING (user_left, user_right)
WHERE o.zone_id IS DISTINCT FROM n.zone_id
