-- Each user's ten best recommended partners.
WITH candidates AS (
    SELECT unnest([user_left, user_right]) AS user_id, unnest([user_right, user_left]) AS suggested_user,
           coalesce(m.mutual_contacts, 0) AS mutual_contacts, shared_channels, distance_km
    FROM @recommended_pairs LEFT JOIN @mutual_contacts m USING (user_left, user_right)
)
SELECT user_id, row_number() OVER w::INT AS nth, suggested_user, mutual_contacts, shared_channels, distance_km
FROM candidates
WINDOW w AS (PARTITION BY user_id ORDER BY mutual_contacts DESC, shared_channels DESC, distance_km, suggested_user)
QUALIFY nth <= 10
