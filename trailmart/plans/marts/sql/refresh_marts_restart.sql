-- The marts' sizes after a run that was resumed once, after the user mart.
SELECT 'user' AS mart, count(*) AS row_count, 1 AS attempt FROM @user_mart
UNION ALL
SELECT 'zone', count(*), 2 FROM @zone_mart
UNION ALL
SELECT 'friend', count(*), 2 FROM @friend_recommendations
