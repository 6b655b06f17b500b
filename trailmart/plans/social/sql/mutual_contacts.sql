-- All pairs of users with a common contact.
WITH links AS (SELECT * FROM @contact_links)
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS mutual_contacts
FROM links a JOIN links b ON a.contact = b.contact AND a.user_id < b.user_id
GROUP BY ALL
