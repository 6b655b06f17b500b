-- Strangers with at least two common contacts.
SELECT * FROM @mutual_contacts ANTI JOIN @contact_pairs ON u1 = user_left AND u2 = user_right WHERE mutual_contacts >= 2
