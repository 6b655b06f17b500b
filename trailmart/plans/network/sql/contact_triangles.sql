-- The pairs of each user's contacts who are contacts of each other.
WITH links AS (SELECT * FROM @contact_links), closed AS (
    SELECT a.user_id, count(*) AS pairs
    FROM links a
    JOIN links b ON a.user_id = b.user_id AND a.contact < b.contact
    JOIN links c ON c.user_id = a.contact AND c.contact = b.contact
    GROUP BY ALL
)
SELECT user_id, contacts, coalesce(pairs, 0) AS triangles,
       coalesce(pairs / (contacts * (contacts - 1) / 2), 0) AS clustering
FROM (SELECT user_id, count(*) AS contacts FROM links GROUP BY ALL) LEFT JOIN closed USING (user_id)
