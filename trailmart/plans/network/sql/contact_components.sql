-- The smallest user that each user can reach through contacts.
WITH RECURSIVE links AS (SELECT * FROM @contact_links), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM links GROUP BY user_id HAVING user_id < min(contact)
    UNION
    SELECT contact, origin FROM reached JOIN links USING (user_id) WHERE origin < contact
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT user_id, min(origin) AS component_id FROM reached GROUP BY user_id)
