-- DBSCAN over all pairs of positions, with a transitive closure over the cores.
WITH RECURSIVE neighbours AS (
    SELECT unnest([user_left, user_right]) AS user_id, unnest([user_right, user_left]) AS other
    FROM @pairs_within_radius
), cores AS (
    SELECT user_id FROM neighbours GROUP BY user_id HAVING count(*) >= 4
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM cores
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (user_id)
    WHERE other IN (SELECT user_id FROM cores) AND origin < other
), clustered AS (
    SELECT user_id, min(origin) AS cluster_id FROM reached GROUP BY user_id
), adjacent AS (
    SELECT n.user_id, min(cluster_id) AS cluster_id
    FROM neighbours n JOIN clustered c ON c.user_id = n.other
    GROUP BY ALL
)
SELECT user_id,
       CASE WHEN c.cluster_id IS NOT NULL THEN 'core'
            WHEN a.cluster_id IS NOT NULL THEN 'border'
            ELSE 'noise' END AS member_kind,
       coalesce(c.cluster_id, a.cluster_id) AS cluster_id
FROM @positions LEFT JOIN clustered c USING (user_id) LEFT JOIN adjacent a USING (user_id)
