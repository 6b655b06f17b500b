-- Recommended pairs as of a run on 1 May 2025.
SELECT user_left, user_right, TIMESTAMP '2025-05-01' AS processed_dttm, zone_id,
       timezone(city_clock, timezone('UTC', processed_dttm)) AS local_time
FROM @recommended_pairs
