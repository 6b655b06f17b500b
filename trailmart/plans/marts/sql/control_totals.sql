-- Rows and a total per mart and zone.
SELECT 'user' AS mart, act_city AS zone_id, count(*) AS row_count, sum(coalesce(travel_count, 0))::BIGINT AS total
FROM @user_mart GROUP BY ALL
UNION ALL
SELECT 'zone', zone_id, count(*), sum(week_message + week_reaction + week_subscription)::BIGINT
FROM @zone_mart GROUP BY ALL
UNION ALL
SELECT 'friend', zone_id, count(*), count(DISTINCT user_left)
FROM @friend_recommendations GROUP BY ALL
