-- Distinct users per day, week and month, by city and overall.
SELECT grain, period_start, zone_id, count(DISTINCT user_id) AS active_users
FROM (
    SELECT grain, date_trunc(grain, datetime)::DATE AS period_start, city_name AS zone_id, user_id
    FROM @trail, (VALUES ('day'), ('week'), ('month')) grains(grain)
)
GROUP BY grain, period_start, ROLLUP (zone_id)
