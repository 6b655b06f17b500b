-- Each city's distinct users over the 28 days that end on each of its active days.
WITH presence AS (SELECT city_name AS zone_id, event_date, user_id FROM @daily_presence)
SELECT d.zone_id, d.event_date, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT zone_id, event_date FROM presence) d
JOIN presence p ON p.zone_id = d.zone_id AND d.event_date - p.event_date BETWEEN 0 AND 27
GROUP BY ALL
