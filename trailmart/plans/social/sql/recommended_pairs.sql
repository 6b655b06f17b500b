-- Nearby strangers with a common channel.
SELECT * FROM @nearby_pairs WHERE shared_channels > 0 AND NOT in_contact
