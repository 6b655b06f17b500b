-- Days with at least five users and more than twice the mean of the 28 days before.
WITH daily AS (SELECT * FROM @zone_daily_users)
SELECT d.zone_id, d.event_date, d.users, coalesce(sum(b.users), 0)::DOUBLE / 28 AS baseline
FROM daily d LEFT JOIN daily b ON b.zone_id = d.zone_id AND d.event_date - b.event_date BETWEEN 1 AND 28
WHERE d.event_date - (SELECT min(event_date) FROM daily) >= 28 AND d.users >= 5
GROUP BY d.zone_id, d.event_date, d.users
HAVING d.users > 2 * baseline
