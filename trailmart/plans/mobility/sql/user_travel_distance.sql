-- Each user's hops summed up, and the farthest point from their first.
SELECT user_id, count(*) AS points, coalesce(sum(distance_km), 0) AS total_km,
       coalesce(max(distance_km), 0) AS longest_hop_km, max(KM(origin.lat, origin.lon, lat, lon)) AS range_km
FROM @hops
GROUP BY user_id
