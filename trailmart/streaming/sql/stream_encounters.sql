-- Pairs of users with messages at most ten minutes and a kilometre apart.
WITH messages AS (SELECT * FROM @trail WHERE event_type = 'message'), compared AS (
    SELECT a.user_id AS one, b.user_id AS other, b.datetime, KM(a.lat, a.lon, b.lat, b.lon) AS km
    FROM messages a JOIN messages b ON b.datetime BETWEEN a.datetime AND a.datetime + INTERVAL 10 MINUTE
)
SELECT least(one, other) AS user_left, greatest(one, other) AS user_right,
       min(datetime) AS first_met, max(datetime) AS last_met, min(km) AS closest_km
FROM compared
WHERE one <> other AND km <= 1
GROUP BY ALL
