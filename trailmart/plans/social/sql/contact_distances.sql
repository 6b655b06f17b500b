-- Contact pairs and their messages per band of distance.
WITH measured AS (
    SELECT sent_by_u1, sent_by_u2, CASE WHEN a.lat + b.lat IS NOT NULL THEN KM(a.lat, a.lon, b.lat, b.lon) END AS km
    FROM @contact_pairs LEFT JOIN @positions a ON a.user_id = u1 LEFT JOIN @positions b ON b.user_id = u2
)
SELECT list_max([edge FOR edge IN [0, 1, 2, 5, 10, 20, 50, 100, 500, 2000] IF edge <= km]) AS from_km,
       count(*) AS pairs, count(*) FILTER (sent_by_u1 > 0 AND sent_by_u2 > 0) AS two_way_pairs,
       sum(sent_by_u1 + sent_by_u2)::BIGINT AS messages
FROM measured
GROUP BY 1
