-- Active users per week of registration, zone and weeks since.
WITH cohorts AS (
    SELECT user_id, date_trunc('week', registered_at)::DATE AS cohort_week, zone_id,
           count(*) OVER (PARTITION BY cohort_week, zone_id) AS cohort_users
    FROM @user_registrations
)
SELECT cohort_week, zone_id, ((datetime::DATE - cohort_week) // 7)::INT AS weeks_since, cohort_users,
       count(DISTINCT user_id) AS active_users
FROM cohorts JOIN @flatten_events USING (user_id)
WHERE datetime IS NOT NULL
GROUP BY ALL
