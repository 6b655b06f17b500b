-- Every contact in both directions.
SELECT unnest([u1, u2]) AS user_id, unnest([u2, u1]) AS contact FROM @contact_pairs
